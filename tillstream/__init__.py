"""Retail sales and order analytics on PySpark, from raw exports and topics to reports."""

__version__ = "0.1.0"
