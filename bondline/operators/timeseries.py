"""Grid operators: spine, bucket means, pivots, carry-forward and event clocks.

State tables are keyed by ``(site[, machine], bucket)`` on a fixed grid, so each
window partition holds at most the grid's bucket count (54,241 for the study
window) whatever the size of the reading tables: the windows below are bounded
by construction and never gather a fact table into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondline.functions.timegrid import (
    clamp_min,
    floor_bucket,
    minutes_between,
    round_bucket,
    ts_lit,
)
from bondline.settings import DEFAULT_WINDOW, StudyWindow


def time_spine(keys: DataFrame, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Every grid bucket for every row of ``keys`` (e.g. the distinct sites).

    Each key row generates its own buckets with ``explode(sequence())``, so the
    spine is produced in parallel across key rows without a join.
    """
    seq = F.sequence(
        ts_lit(window.start),
        ts_lit(window.end),
        F.expr(f"INTERVAL {window.step_minutes} MINUTES"),
    )
    return keys.select(*keys.columns, F.explode(seq).alias("bucket"))


def assign_bucket(df: DataFrame, ts: str = "result_on", step_minutes: int = 15) -> DataFrame:
    """Adds ``bucket``: the start of the grid bucket containing ``ts`` (floored)."""
    return df.withColumn("bucket", floor_bucket(ts, step_minutes))


def bucket_avg(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    ts: str = "result_on",
    step_minutes: int = 15,
    count_name: str = "n_numeric",
) -> DataFrame:
    """Mean of ``value`` per key and floored bucket; empty buckets have no row.

    Partial aggregation runs map-side, so the shuffle carries one row per key,
    bucket and map task.
    """
    return (
        assign_bucket(df, ts, step_minutes)
        .groupBy(*keys, "bucket")
        .agg(F.count(value).alias(count_name), F.avg(value).alias("avg_value"))
    )


def pivot_means(
    df: DataFrame,
    keys: Sequence[str],
    name_col: str,
    value_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Long to wide with a fixed column list: ``out_col = avg(value where name == name)``.

    The output columns are given, so there is no extra job to discover pivot
    values and the schema does not depend on the data.
    """
    named = df.where(F.col(name_col).isin(list(columns.values())))
    return together(named, keys, name_col, value_col).groupBy(*keys).agg(*named_means(columns, name_col, value_col))


def together(df: DataFrame, keys: Sequence[str], *values: str) -> DataFrame:
    """``keys`` and ``values`` of the rows, those of equal keys in one partition.

    For an aggregation into many columns with few rows per key, such as the readings of a bucket: the short rows move, and
    each wide result is built once. Summing before the move would build one for almost every row.
    """
    return df.select(*keys, *values).repartition(*keys)


def named_means(columns: Mapping[str, str], name_col: str = "name", value_col: str = "value") -> list[Column]:
    """The mean of each measure: ``out_col = avg(value where name == name)``."""
    return [F.avg(F.when(F.col(name_col) == name, F.col(value_col))).alias(out) for out, name in columns.items()]


def forward_fill(
    df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Carry each column's last non-null value forward in ``order`` per key, with no limit.

    Leading nulls stay null and non-null values are unchanged.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def fill_grid(
    known: Sequence[DataFrame], grid_keys: DataFrame, columns: Sequence[str], window: StudyWindow = DEFAULT_WINDOW,
    momentary: Sequence[str] = (),
) -> DataFrame:
    """Every grid bucket of every row of ``grid_keys`` with the last known value of each column.

    The frames of ``known`` have rows only where something is known, each column at most once per key and bucket;
    rows before the grid count for it. ``momentary`` columns hold in their own bucket only. The values are carried
    from known row to known row, and each row is then spread over the buckets up to the next one, so
    that buckets without news are neither shuffled nor sorted.
    """
    keys = grid_keys.columns
    first = grid_keys.select(*keys, ts_lit(window.start).alias("bucket"), F.lit(True).alias("_grid"))
    rows = merge_on_keys([*known, first], [*keys, "bucket"], cluster_by=keys)
    step = F.expr(f"INTERVAL {window.step_minutes} MINUTES")
    following = F.lead("bucket").over(Window.partitionBy(*keys).orderBy("bucket"))
    filled = forward_fill(rows.withColumn("_next", following), keys, "bucket", [*columns, "_grid"])
    held = filled.where(F.col("_grid") & F.col("bucket").between(ts_lit(window.start), ts_lit(window.end)))
    until = F.least(F.col("_next") - step, ts_lit(window.end))
    spread = held.withColumnRenamed("bucket", "_from").withColumn("bucket", F.explode(F.sequence("_from", until, step)))
    return spread.select(
        *keys, "bucket", *columns, *(F.when(F.col("bucket") == F.col("_from"), F.col(c)).alias(c) for c in momentary)
    )


def merge_on_keys(
    frames: Sequence[DataFrame], keys: Sequence[str], cluster_by: Sequence[str] | None = None
) -> DataFrame:
    """Full outer alignment of frames that each have at most one row per key.

    Instead of chaining outer joins (one shuffle each, and no join reordering for
    outer joins), the frames are stacked by name and collapsed with one
    aggregation. Every non-key column must come from exactly one frame.
    ``cluster_by`` (a prefix of ``keys``) hash-partitions the stacked rows first,
    so a following window partitioned by those columns needs no second shuffle.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    if cluster_by:
        stacked = stacked.repartition(*cluster_by)
    values = [c for c in stacked.columns if c not in keys]
    return stacked.groupBy(*keys).agg(*[F.max(c).alias(c) for c in values])


def events_per_bucket(
    events: DataFrame, keys: Sequence[str], ts: str = "ts", how: str = "round", step_minutes: int = 15
) -> DataFrame:
    """Places events on the grid (``round``: nearest, halves to even; ``floor``: floored)
    and keeps the latest event time per bucket as ``event_ts``."""
    place = round_bucket if how == "round" else floor_bucket
    return (
        events.withColumn("bucket", place(ts, step_minutes))
        .groupBy(*keys, "bucket")
        .agg(F.max(ts).alias("event_ts"))
    )


def minutes_since_events(
    grid: DataFrame,
    placed: DataFrame,
    keys: Sequence[str],
    time_col: str = "event_ts",
    clamp: bool = True,
) -> DataFrame:
    """For each grid row, minutes from the latest placed time at or before its bucket.

    ``placed`` has one row per ``keys + bucket`` with ``time_col``; placed buckets
    off the grid still count for later grid buckets. Negative minutes (an event
    rounded up to a later bucket) are clamped to 0 when ``clamp`` is set. Grid
    rows with no earlier event get null.
    """
    marks = placed.select(*keys, "bucket", F.col(time_col).alias("_t"), F.lit(False).alias("_grid"))
    rows = grid.select(*keys, "bucket", F.lit(None).cast("timestamp_ntz").alias("_t"), F.lit(True).alias("_grid"))
    # Marks sort before the grid row of the same bucket, so one window over the
    # stacked rows carries the latest mark at or before each grid bucket.
    w = Window.partitionBy(*keys).orderBy("bucket", "_grid").rowsBetween(Window.unboundedPreceding, 0)
    carried = marks.unionByName(rows).withColumn("_last", F.last("_t", ignorenulls=True).over(w))
    minutes = minutes_between("_last", "bucket")
    return carried.where("_grid").select(
        *keys, "bucket", (clamp_min(minutes) if clamp else minutes).alias("minutes")
    )


def last_by(value: Column | str, *order: str) -> Column:
    """The value of the row with the greatest ``order`` tuple (null values kept)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.max_by(v, F.struct(*order))


def asof_latest(
    probes: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    with_source_bucket: bool = False,
) -> DataFrame:
    """Backward as-of lookup: for each probe bucket, the latest non-null value of each
    column at or before it, per key.

    ``series`` has each column at most once per ``keys + bucket``. Probes and series are
    stacked and carried forward in one window per key; probes are then kept.
    With ``with_source_bucket`` each column ``c`` gets ``c_from``, the bucket its
    value came from.
    """
    s = series.select(*keys, "bucket", *columns)
    if with_source_bucket:
        s = s.withColumns({f"{c}_from": F.when(F.col(c).isNotNull(), F.col("bucket")) for c in columns})
    p = probes.select(*keys, "bucket").distinct().withColumn("_probe", F.lit(True))
    merged = merge_on_keys([s, p], [*keys, "bucket"], cluster_by=keys)
    carry = list(columns) + ([f"{c}_from" for c in columns] if with_source_bucket else [])
    filled = forward_fill(merged, keys, "bucket", carry)
    return filled.where(F.col("_probe")).drop("_probe")
