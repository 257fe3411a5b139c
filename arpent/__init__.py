"""Arpent: clean, validate, store and analyse French property sales with Apache Spark."""

__version__ = "0.1.0"
