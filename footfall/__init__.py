"""Batch and streaming clickstream analytics on Spark: rankings, traffic, preferences and risk."""

__version__ = "0.1.0"
