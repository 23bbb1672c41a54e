"""Numerical implementations of the three forecasting models, called by Spark on series aggregated by day."""
