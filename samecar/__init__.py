"""Rank racing drivers by their pace against teammates in the same car, using Spark."""

__version__ = "0.1.0"
