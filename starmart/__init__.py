"""Build, audit and query a retail star-schema warehouse on Spark."""

__version__ = "0.1.0"
