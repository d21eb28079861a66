"""Load, validate, store and analyse ten-minute weather-station observations on Spark."""

__version__ = "0.2.0"
