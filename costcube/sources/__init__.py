"""Readers of the stored tables and of landed usage export files."""

from costcube.sources.tables import (
    read_export_rows,
    read_table,
    read_usage_exports,
    read_usage_records,
    read_usage_tags,
)

__all__ = ["read_export_rows", "read_table", "read_usage_exports", "read_usage_records", "read_usage_tags"]
