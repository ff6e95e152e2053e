"""Tillworks: an e-commerce data warehouse on Spark, from CSV ingestion to dashboards."""

__version__ = "0.1.0"
