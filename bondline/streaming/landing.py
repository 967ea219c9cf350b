"""Feeding a file stream from a stored table, in entry order.

A backfill (or a test) replays a table into a landing folder in ranges of
``entry_on``, written one after the other; a file-source stream then sees the
ranges in the order they were entered. A large range is split into files of
even size, so no task writes or reads a whole range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondline.sources.store import committed


BATCHES = 6


def files_per_batch(spark: SparkSession, folder: str, batches: int = BATCHES) -> int:
    """How many landed files a micro-batch takes, so that all of them make up at most ``batches``."""
    return max(1, -(-len(spark.read.parquet(folder).inputFiles()) // batches))


def replay_into_landing(df: DataFrame, folder: str, order_col: str = "entry_on", batches: int = BATCHES) -> None:
    """Writes the readings of ``df`` that ``folder`` lacks as up to ``batches`` ranges in ``order_col`` order.

    What an earlier call landed is recognised by ``reading_id``, so a table that has grown, or a
    call that was stopped, adds only what is missing.
    Batch boundaries are whole months of ``order_col`` split into contiguous
    groups; only the (small) list of months reaches the driver.
    """
    spark: SparkSession = df.sparkSession
    if committed(spark, folder):
        df = df.join(spark.read.schema(df.schema).parquet(folder).select("reading_id"), "reading_id", "left_anti").select(*df.columns)
    month = F.trunc(F.to_date(order_col), "month")
    months = sorted(r.m for r in df.select(month.alias("m")).distinct().collect() if r.m is not None)
    size = max(1, -(-len(months) // batches))
    groups = [months[i:i + size] for i in range(0, len(months), size)]
    for i, group in enumerate(groups):
        part = df.where(month.isin(group)) if i else df.where(month.isin(group) | F.col(order_col).isNull())
        part.hint("rebalance").write.mode("append").parquet(folder)
