"""The shared folder a cluster names for checkpoints, and the session's checkpoint folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileStatus:
    """What lies at a path; a file written anew has another version, a folder never has."""

    is_folder: bool
    version: str


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def file_status(spark: SparkSession, path: str) -> FileStatus | None:
    """Status of a path in any store that Spark reads; None if nothing is there."""
    files, place = _file_system(spark, path)
    if not files.exists(place):
        return None
    found = files.getFileStatus(place)
    if found.isDirectory():
        return FileStatus(True, "")
    return FileStatus(False, f"{found.getModificationTime()}-{found.getLen()}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if there is no such folder."""
    files, place = _file_system(spark, path)
    return [found.getPath().getName() for found in files.listStatus(place)] if files.exists(place) else []


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, with the folders above it."""
    files, place = _file_system(spark, path)
    files.create(place, False).close()


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made in this run."""
    files, place = _file_system(spark, path)
    files.delete(place, True)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, else the warehouse folder."""
    for key in ("spark.checkpoint.dir", "spark.sql.warehouse.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    raise RuntimeError("no shared folder: set spark.checkpoint.dir")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of this session's context.

    A cluster names it in ``spark.checkpoint.dir``; only when it is not set
    anywhere is a folder under the warehouse used.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = f"{shared_dir(spark)}/_checkpoints"
    context.setCheckpointDir(folder)
    return context.getCheckpointDir() or folder
