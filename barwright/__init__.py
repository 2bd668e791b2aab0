"""End-of-day stock market data on Apache Spark.

A *bar* is one symbol's open, high, low, close and volume on one exchange and date. A *listing* is a symbol on
one exchange. A *session* is a date on which anything traded on an exchange.
"""

__version__ = "0.1.0"
