"""Predefined jobs. Each takes a Spark session and the raw data directory and returns a DataFrame."""
