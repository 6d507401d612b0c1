"""Reading and writing tables: CSV landing files, Parquet tables, the run store."""

from dimflow.sources.files import (
    path_exists, read_csv_inferred, read_csv_raw, read_if_exists, read_table,
    scratch_root,
)
from dimflow.sources.store import DimensionStore

__all__ = [
    "path_exists", "read_csv_inferred", "read_csv_raw", "read_if_exists",
    "read_table", "scratch_root", "DimensionStore",
]
