"""Conversion, attribution and acquisition analytics for subscription businesses, on Spark."""

__version__ = "0.1.0"
