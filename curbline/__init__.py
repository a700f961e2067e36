"""Taxi and ride-hail analytics on Spark: cleaning, reports, tip models and live event streams."""

__version__ = "0.1.0"
