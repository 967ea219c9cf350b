"""A versioned Parquet table store with atomic commits.

Each write goes to a fresh version folder ``<table>/v=<stamp>-<id>``. Spark's
file committer writes ``_SUCCESS`` only after every task has committed, so a
version is visible to readers exactly when it is complete: a job stopped
half-way leaves the previous version as the current one, and rerunning simply
writes a new version. Readers pick the newest version that has ``_SUCCESS``.

Old versions are never removed here; retention belongs to whoever operates
the warehouse.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bondline.sources.tables import SCHEMAS, table_path

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether a write into ``folder`` has been completed."""
    fs, path = _fs(spark, folder.rstrip("/") + "/_SUCCESS")
    return fs.exists(path)


def content_identity(spark: SparkSession, root: str) -> str:
    """A short name for the present content of the plant tables in ``root``: their files' names, sizes and times.

    Other tables beside them don't count.
    """
    found = []
    for name in SCHEMAS:
        fs, table = _fs(spark, table_path(root, name))
        files = fs.listFiles(table, True) if fs.exists(table) else None
        while files is not None and files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode("utf-8")).hexdigest()[:12]


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    """Complete versions of ``table``, oldest first."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(status.getPath().toString())
    return sorted(versions)


def current_version(spark: SparkSession, table: str) -> str | None:
    versions = committed_versions(spark, table)
    return versions[-1] if versions else None


def commit(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of ``table``; returns the version path.

    Rows are gathered by ``partition_by`` first, so a partition gets few files; large ones are split.
    """
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{table.rstrip('/')}/{VERSION_PREFIX}{stamp}"
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_current(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The newest complete version of ``table``, or None when there is none."""
    version = current_version(spark, table)
    if version is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version)


def commit_and_read(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Commit ``df`` and return the committed rows, read back from storage.

    Reading back cuts the lineage: later stages start from the stored table.
    Partition columns come back last; the original column order is restored.
    """
    spark = df.sparkSession
    path = commit(df, table, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def mark_done(spark: SparkSession, marker: str, payload: str) -> None:
    """Atomically create a small marker file: write a temporary name, then rename.

    An existing marker is left as it is, so marking twice is harmless.
    """
    fs, target = _fs(spark, marker)
    if fs.exists(target):
        return
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(marker + f".tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, True)
    out.write(bytearray(payload.encode("utf-8")))
    out.close()
    fs.rename(tmp, target)


def read_marker(spark: SparkSession, marker: str) -> str | None:
    """The text of a marker file, or None when it does not exist."""
    fs, target = _fs(spark, marker)
    if not fs.exists(target):
        return None
    return "\n".join(r.value for r in spark.read.text(marker).collect())


def dataset_folder(warehouse: str, root: str) -> str:
    """A stable warehouse subfolder for one input data set (its folder name plus a hash)."""
    name = root.rstrip("/").rsplit("/", 1)[-1] or "data"
    digest = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{warehouse.rstrip('/')}/{name}-{digest}"
