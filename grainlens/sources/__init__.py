"""Readers for the landed feeds, each with an explicit schema."""

from grainlens.sources.tables import Tables, SCHEMAS, read_table

__all__ = ["Tables", "SCHEMAS", "read_table"]
