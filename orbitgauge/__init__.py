"""Spark jobs that measure how accurately satellites are tracked."""

__version__ = "0.1.0"
