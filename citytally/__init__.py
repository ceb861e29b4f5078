"""Batch and streaming reports over a city's data feeds, written with PySpark DataFrames."""

__version__ = "0.1.0"
