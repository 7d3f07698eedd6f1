"""Data cleaning, credit-risk and customer analytics for bank contact data on Apache Spark."""

__version__ = "0.1.0"
