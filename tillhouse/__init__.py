"""Turn a retailer's messy purchase feeds into analytics-ready tables with Spark."""

__version__ = "0.1.0"
