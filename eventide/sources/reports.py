"""Report tables: each report is stored under its name, and all reports of a run are replaced at once.

Reports live in a shared folder: the one set by ``spark.eventide.reports.dir``,
or else a ``reports`` folder under the cluster's ``spark.checkpoint.dir``, or
else under ``spark.sql.warehouse.dir``.

Every run writes a new version of its tables into ``<report>/<version>``. When all
are complete it adds one small file, ``_published/<version>``, and from then on
they are the current ones. So readers never meet a gap or a mixture of two runs, and a run that
fails at any point changes nothing. Versions sort by the time their run began.
Earlier ones stay until the folder's owner removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.storage import create_file, list_names, remove_made, shared_dir

REPORTS_DIR_CONF = "spark.eventide.reports.dir"


def reports_root(spark: SparkSession) -> str:
    """Folder holding the stored reports."""
    configured = spark.conf.get(REPORTS_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/eventide/reports"


def _report_folder(spark: SparkSession, name: str, root: str | None) -> tuple[str, str]:
    if not name or "/" in name or name.startswith(("_", ".")):
        raise ValueError(f"invalid report name {name!r}")
    root = (root or reports_root(spark)).rstrip("/")
    return root, f"{root}/{name}"


def report_path(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    """Location of the current table of the report ``name``; None if it was never published."""
    root, folder = _report_folder(spark, name, root)
    published = set(list_names(spark, f"{root}/_published"))
    current = max((version for version in list_names(spark, folder) if version in published), default=None)
    return current and f"{folder}/{current}"


def write_report(
    report: DataFrame, name: str, root: str | None = None, files: int | None = 1, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the stored table ``name`` with ``report`` and return it read back.

    Reports are small aggregates (per day, category or platform, or a top-k),
    so they are written as ``files`` Parquet files; pass ``None`` to keep the
    partitioning of a large result, and ``partition_by`` to lay it out in folders. The returned frame is the stored table,
    with the same columns and types.
    """
    return write_reports({name: report}, root, files, partition_by)[name]


def write_reports(
    reports: dict[str, DataFrame], root: str | None = None, files: int | None = 1, partition_by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Replace the stored tables of all ``reports``, by name, and return them read back.

    The reports are computed side by side. They become current together, and only
    when all have succeeded: a failed run leaves the last good ones as they were.
    The returned frames keep reading this run's tables.
    """
    if not reports:
        return {}
    spark = next(iter(reports.values())).sparkSession
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%fZ}-{uuid.uuid4().hex[:8]}"
    roots = [_report_folder(spark, name, root) for name in reports]
    paths = {name: f"{folder}/{version}" for name, (_, folder) in zip(reports, roots)}

    def compute(name: str) -> None:
        report = reports[name]
        (report if files is None else report.coalesce(files)).write.partitionBy(*partition_by).parquet(paths[name])

    try:
        with ThreadPoolExecutor(max_workers=len(reports)) as pool:
            list(pool.map(compute, reports))
        create_file(spark, f"{roots[0][0]}/_published/{version}")
    except BaseException:
        for path in paths.values():
            remove_made(spark, path)
        raise
    return {name: spark.read.schema(report.schema).parquet(paths[name]) for name, report in reports.items()}


def read_report(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The stored report ``name`` as last published."""
    path = report_path(spark, name, root)
    if path is None:
        raise FileNotFoundError(f"report {name!r} was never published")
    return spark.read.parquet(path)
