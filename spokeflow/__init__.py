"""Spark jobs that turn bike-station sensor events into features, models and forecasts."""

__version__ = "0.1.0"
