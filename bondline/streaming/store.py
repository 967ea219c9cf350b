"""Batch delta tables for exactly-once results from ``foreachBatch``.

Each micro-batch writes its contribution under ``<table>/batch=<id>`` as a
versioned commit (see ``sources.store``). A batch's delta depends only on the
batch's rows and on the deltas of earlier batches, so when Spark replays a batch
after a restart the rewritten delta is identical and simply becomes the
current version: nothing is counted twice and nothing is lost. Readers take
the current version of every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondline.sources.store import _fs, commit, current_version

BATCH_PREFIX = "batch="


class DeltaTable:
    """An append-only table of per-batch deltas."""

    def __init__(self, spark: SparkSession, path: str, schema):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, batch_id: int, df: DataFrame) -> None:
        commit(df.select(*self.schema.fieldNames()), f"{self.path}/{BATCH_PREFIX}{batch_id:09d}")

    def _batch_versions(self, before: int | None = None) -> list[str]:
        fs, root = _fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith(BATCH_PREFIX):
                continue
            batch = int(name[len(BATCH_PREFIX):])
            if before is not None and batch >= before:
                continue
            version = current_version(self.spark, status.getPath().toString())
            if version is not None:
                out.append((batch, version))
        return [v for _, v in sorted(out)]

    def read(self, before: int | None = None, with_batch: bool = False) -> DataFrame:
        """Union of the current deltas of all batches (or of batches before ``before``)."""
        from pyspark.sql import functions as F

        versions = self._batch_versions(before)
        if not versions:
            empty = self.spark.createDataFrame([], self.schema)
            return empty.withColumn("batch_id", F.lit(None).cast("long")) if with_batch else empty
        df = self.spark.read.schema(self.schema).parquet(*versions)
        if with_batch:
            batch = F.regexp_extract(F.input_file_name(), BATCH_PREFIX + r"([0-9]+)", 1).cast("long")
            df = df.withColumn("batch_id", batch)
        return df
