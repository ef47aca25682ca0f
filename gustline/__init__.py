"""Delivery-disruption risk from daily weather forecasts, computed with Spark."""

__version__ = "0.1.0"
