"""Readers for the shop tables, a parallel JDBC loader and synthetic generators."""

from martlet.sources.tables import ShopTables, read_table

__all__ = ["ShopTables", "read_table"]
