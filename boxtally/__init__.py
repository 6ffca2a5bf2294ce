"""Bank reporting aggregates, defined by equations over form boxes and computed on Spark."""

__version__ = "0.1.0"
