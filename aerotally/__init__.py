"""Airline on-time analytics on Apache Spark, over stored tables and live streams."""

__version__ = "0.1.0"
