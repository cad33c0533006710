"""Warehouse loads, data quality and analytics for a hotel chain with gift shops, on Spark."""

__version__ = "0.1.0"
