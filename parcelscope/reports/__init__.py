"""Aggregate reports. Each report takes marts or tables and returns a DataFrame."""
