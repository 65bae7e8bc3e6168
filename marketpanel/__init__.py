"""Regional housing and economic time series on Spark, for any number of markets at once."""

__version__ = "0.1.0"
