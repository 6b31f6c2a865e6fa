"""Analyses of stored time series and plan figures."""
