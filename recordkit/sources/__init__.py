"""Inputs and outputs: table reads, file exports and the versioned table store."""

from recordkit.sources.csv import csv_to_table, read_csv
from recordkit.sources.csv_files import read_csv_files, store_csv_files
from recordkit.sources.releases import release_catalog, release_lines
from recordkit.sources.export import csv_record, read_csv_export, read_jsonl_export, write_csv, write_jsonl
from recordkit.sources.store import TableStore, shared_work_dir
from recordkit.sources.tables import MissingColumnsError, read_table, require_columns, require_names

__all__ = [
    "MissingColumnsError",
    "TableStore",
    "csv_record",
    "csv_to_table",
    "read_csv",
    "read_csv_export",
    "read_csv_files",
    "read_jsonl_export",
    "read_table",
    "release_catalog",
    "release_lines",
    "require_columns",
    "require_names",
    "shared_work_dir",
    "store_csv_files",
    "write_csv",
    "write_jsonl",
]
