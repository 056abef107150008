"""Origin-destination demand features and forecasts for rail networks, on Spark."""

__version__ = "0.1.0"
