"""Data quality checks and loan analytics on Apache Spark."""

__version__ = "0.1.0"
