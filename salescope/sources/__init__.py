"""Readers for the raw retail tables, each with a declared schema."""

from salescope.sources.schemas import RAW_SCHEMAS
from salescope.sources.tables import RetailTables, read_table

__all__ = ["RAW_SCHEMAS", "RetailTables", "read_table"]
