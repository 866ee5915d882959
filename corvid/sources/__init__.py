"""Readers and writers: Parquet tables, CSV and text files, CSV reports and
snapshot tables that are replaced or merged atomically."""

from corvid.sources.tables import load_table
from corvid.sources.files import (read_csv, read_lines, parse_fields, rows_to_frame)
from corvid.sources.sinks import (write_csv, write_report, write_table)

__all__ = ["load_table", "read_csv", "read_lines", "parse_fields", "rows_to_frame",
           "write_csv", "write_report", "write_table"]
