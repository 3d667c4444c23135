"""Football match analytics and score forecasting on Apache Spark."""

__version__ = "0.1.0"
