"""Readers and writers: landed tables, curated CSV files and partitioned Parquet layers."""

from tradelens.sources.tables import (
    describe_schema,
    load_typed_csv,
    lookup_table,
    read_table,
    scan_csv,
    scan_parquet,
)
from tradelens.sources.sinks import write_csv, write_partitioned

__all__ = [
    "describe_schema",
    "load_typed_csv",
    "lookup_table",
    "read_table",
    "scan_csv",
    "scan_parquet",
    "write_csv",
    "write_partitioned",
]
