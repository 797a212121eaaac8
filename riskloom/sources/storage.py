"""Helpers for small files and scratch space on the file system shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch folders created within the current short_lived_scratch block.
_TEMP_FOLDERS: ContextVar[list[str]] = ContextVar("short_lived")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def uri_path(spark: SparkSession, location: str) -> str:
    """Return the location's absolute, percent-encoded URI path, without scheme or host."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().getRawPath()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def next_numbered_path(spark: SparkSession, folder: str) -> str:
    """Return the path for the folder's next sequence number, zero-padded to sort after existing entries."""
    prefixes = [name.partition(".")[0] for name in list_names(spark, folder)]
    return f"{folder}/{max((int(prefix) for prefix in prefixes if prefix.isdigit()), default=0) + 1:06d}"


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def size_in_bytes(spark: SparkSession, location: str) -> int:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(location)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which outlives any executor.

    Only a local session may go without that setting.
    """
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage for intermediate results. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/riskloom-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _TEMP_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this block when it exits. Intended for continuously running jobs."""
    created_folders: list[str] = []
    token = _TEMP_FOLDERS.set(created_folders)
    try:
        yield
    finally:
        _TEMP_FOLDERS.reset(token)
        for folder in created_folders:
            file_system, path = _resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, computing it once and truncating its lineage.

    Unlike a checkpoint, the Parquet copy allows column pruning in downstream steps.
    """
    return _write_to_scratch(rows)[0]


def materialize_and_measure(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the size in bytes, with compression and dictionary encoding off."""
    materialized, folder = _write_to_scratch(
        rows, {"compression": "none", "parquet.enable.dictionary": "false"}
    )
    return materialized, size_in_bytes(rows.sparkSession, folder)


def _write_to_scratch(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.options(**options or {}).mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder), folder
