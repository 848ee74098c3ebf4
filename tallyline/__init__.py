"""Analytics on web-server access logs and music catalogues, written as Spark jobs."""

__version__ = "0.1.0"
