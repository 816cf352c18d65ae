"""Readers for the delivered tables and delivered text lines."""

from laborstat.sources.tables import TABLES, read_table, read_tables, table_path

__all__ = ["TABLES", "read_table", "read_tables", "table_path"]
