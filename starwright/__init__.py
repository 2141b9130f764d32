"""Audit, remodel and load a dimensional data warehouse with PySpark."""

__version__ = "0.1.0"
