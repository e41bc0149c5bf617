"""Reports and analytics on record transfers between medical practices, on Apache Spark."""

__version__ = "0.1.0"
