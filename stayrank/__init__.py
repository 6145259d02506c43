"""Hotel search ranking signals from search, page-view and booking logs, on Apache Spark."""

__version__ = "0.1.0"
