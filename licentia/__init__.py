"""Spark jobs that turn a city's license and owner exports into clean, joined, validated datasets."""

__version__ = "0.1.0"
