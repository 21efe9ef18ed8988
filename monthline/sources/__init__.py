"""Table and series readers and writers."""

from monthline.sources.series_store import read_series, write_series
from monthline.sources.tables import (
    first_row, read_csv, read_entry_records,
    read_manifest, read_marker, read_specs, read_table, table_path, write_marker,
    write_table,
)

__all__ = [
    "first_row", "read_csv", "read_entry_records",
    "read_manifest", "read_marker", "read_specs", "read_table", "table_path",
    "write_marker", "write_table", "read_series", "write_series",
]
