"""Readers of the source tables and writers of published tables."""

from .tables import BASE_TABLES, SCHEMAS, Sources, read_sources, read_table

__all__ = ["BASE_TABLES", "SCHEMAS", "Sources", "read_sources", "read_table"]
