"""Typed readers for market tables and landed files."""

from gridlens.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
