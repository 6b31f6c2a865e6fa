"""End-to-end jobs that orchestrate operators, sources and stores in an order that is safe to rerun."""
