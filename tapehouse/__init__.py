"""A Spark lakehouse for stock bars, market news and currency rates."""

__version__ = "0.1.0"
