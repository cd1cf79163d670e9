"""Reading the event export and storing report tables."""

from eventide.sources.events import (
    default_range,
    read_events,
    read_table,
    scan_shards,
    table_path,
    trailing_window,
)
from eventide.sources.reports import read_report, report_path, reports_root, write_report
from eventide.sources.sql import run_sql
from eventide.sources.storage import ensure_checkpoint_dir, shared_dir

__all__ = [
    "default_range",
    "ensure_checkpoint_dir",
    "read_events",
    "read_report",
    "read_table",
    "report_path",
    "reports_root",
    "run_sql",
    "scan_shards",
    "shared_dir",
    "table_path",
    "trailing_window",
    "write_report",
]
