"""Retail sales analytics on PySpark: from uploaded workbooks to published reports."""

__version__ = "0.1.0"
