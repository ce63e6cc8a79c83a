"""Retail analytics on PySpark: audits, a sales model, profiles, marts, streams and predictions."""

__version__ = "0.1.0"
