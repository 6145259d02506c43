"""Structured Streaming jobs that keep output tables correct with arbitrarily late data."""
