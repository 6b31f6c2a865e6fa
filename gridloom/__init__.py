"""Load, validate and analyse the results of energy-system scenario runs with Spark."""
