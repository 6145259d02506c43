"""Data sources and sinks: catalog tables, CSV, versioned tables and scratch storage."""
