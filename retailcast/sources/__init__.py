"""Readers and writers of the raw retail extracts."""

from retailcast.sources.raw import (
    RAW_SCHEMAS,
    RAW_TABLES,
    load_tables,
    read_raw,
)

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "load_tables", "read_raw"]
