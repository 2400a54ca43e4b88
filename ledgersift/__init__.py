"""Transaction scoring, fraud alerting and alert analytics on Apache Spark."""

__version__ = "0.1.0"
