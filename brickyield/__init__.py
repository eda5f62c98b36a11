"""Spark pipelines for screening French property listings as rental investments."""

__version__ = "0.1.0"
