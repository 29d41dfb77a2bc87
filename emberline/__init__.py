"""Spark ETL that loads recurring fire-incident extracts into a validated star schema."""

__version__ = "0.1.0"
