"""Versioned ingestion, cleaning and analysis of published economic series on Apache Spark."""

__version__ = "0.1.0"
