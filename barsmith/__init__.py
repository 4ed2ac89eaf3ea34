"""Equity market data on Spark: trade and ticker loading, eligibility rules, bars and analytics."""

__version__ = "0.1.0"
