"""Product analytics for a feed and a messenger on Spark: marts, reports and anomaly alerts."""

__version__ = "0.1.0"
