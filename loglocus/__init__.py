"""IP address coverage and geolocation for web and ad-server logs, built on Spark."""

__version__ = "0.1.0"
