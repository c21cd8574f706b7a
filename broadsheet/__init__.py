"""Broadsheet: news ingestion, archiving and trend analytics on Apache Spark."""

__version__ = "0.1.0"
