"""Medical-claims warehouse jobs and analytics for Apache Spark."""

__version__ = "0.1.0"
