"""Readers and writers for the retail tables, CSV uploads, JSON export and JDBC."""

from cartwise.sources.tables import read_table, TABLE_NAMES

__all__ = ["read_table", "TABLE_NAMES"]
