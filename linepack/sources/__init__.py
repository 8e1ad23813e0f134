"""Readers and writers for raw extracts, working tables and exported files."""

from linepack.sources.tables import (
    RAW_TABLES, read_csv, read_table, scan_table, table_path,
)
from linepack.sources.sinks import (
    clone_table, reload_table, write_csv, write_table,
)
