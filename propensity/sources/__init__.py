"""Source tables, output folders and typed CSV/Parquet sinks."""

from propensity.sources.tables import SOURCE_SCHEMAS, Sources, table_scan
from propensity.sources.storage import (
    csv_scan,
    csv_sink,
    run_dir,
    shared_work_dir,
    write_and_reload_csv,
    write_and_reload_parquet,
)

__all__ = [
    "SOURCE_SCHEMAS", "Sources", "table_scan", "csv_scan", "csv_sink", "run_dir",
    "shared_work_dir", "write_and_reload_csv", "write_and_reload_parquet",
]
