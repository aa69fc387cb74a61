"""Readers and writers for survey bundles."""

from kulima.sources.tables import SCHEMAS, load_bundle, load_many, read_table, table_path

__all__ = ["SCHEMAS", "load_bundle", "load_many", "read_table", "table_path"]
