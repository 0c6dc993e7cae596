"""Readers with declared schemas, and the sinks the jobs write through."""

from lotline.sources.tables import read_table, table_path
from lotline.sources.storage import (
    append_table,
    latest_version,
    overwrite_partitions,
    overwrite_table,
    work_dir,
    write_new_version,
)

__all__ = [
    "append_table",
    "latest_version",
    "overwrite_partitions",
    "overwrite_table",
    "read_table",
    "table_path",
    "work_dir",
    "write_new_version",
]
