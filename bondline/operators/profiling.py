"""Profiles of a feature table: bands, positions, histograms, correlations and percentiles.

All are aggregations with map-side combining; windows are partitioned by their
report keys, or run over small per-key summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exclude_band(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows clearly outside ``[lo, hi]``: ``x < lo or x > hi``; null and the edges are dropped."""
    return df.where((F.col(col) < lo) | (F.col(col) > hi))


def ordered_positions(df: DataFrame, order: Sequence[str], test_share: float = 0.1) -> DataFrame:
    """Adds a 0-based ``position`` in ``order`` and ``set_name``: the last ``ceil(share * n)`` are 'test'.

    Positions are computed in two levels so no single window holds the table:
    rows are ranked within each day of the first order column, and day sizes are
    accumulated over the (small) table of days.
    """
    first = order[0]
    chunked = df.withColumn("_chunk", F.to_date(first))
    w_in = Window.partitionBy("_chunk").orderBy(*order)
    local = chunked.withColumn("_i", F.row_number().over(w_in) - 1)
    sizes = local.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_n"))
    w_prev = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(w_prev), F.lit(0))).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy(F.lit(1)))
    )
    joined = local.join(F.broadcast(offsets), "_chunk")
    position = (F.col("_offset") + F.col("_i")).cast("long")
    n_test = F.ceil(F.col("_total") * F.lit(test_share))
    return joined.withColumn("position", position).withColumn(
        "set_name", F.when(F.col("position") >= F.col("_total") - n_test, "test").otherwise("train")
    ).drop("_chunk", "_i", "_n", "_offset", "_total")


def pearson(a: str, b: str) -> Column:
    """Sample correlation guarded against constant columns (null instead of an error)."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair, in one aggregation pass."""
    casted = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    pairs = [(a, b) for a in cols for b in cols]
    aggs = [pearson(a, b).alias(f"{i}") for i, (a, b) in enumerate(pairs)]
    wide = casted.agg(*aggs)
    stack = ", ".join(f"'{a}', '{b}', `{i}`" for i, (a, b) in enumerate(pairs))
    long = wide.selectExpr(f"stack({len(pairs)}, {stack}) as (col_a, col_b, corr)")
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("corr")))
    return long.withColumn("corr", F.when(F.col("corr").isNotNull(), clipped))


def correlations(rows: DataFrame, by: Sequence[str], x: str, y: str, *more: Column) -> DataFrame:
    """Rows and sample correlation of ``x`` and ``y`` per group, over rows that have both.

    Co-moments are merged map-side, so a group of any size costs one row per task. ``corr`` is null with fewer
    than two rows or a constant side. ``more`` are further aggregates over the same rows.
    """
    moments = {"_xy": F.regr_sxy(y, x), "_xx": F.regr_sxx(y, x), "_yy": F.regr_syy(y, x)}
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    sums = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), varies.alias("_varies"), *(m.alias(n) for n, m in moments.items()), *more
    )
    corr = F.try_divide("_xy", F.sqrt("_xx") * F.sqrt("_yy"))
    clipped = F.when(F.col("_varies"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)))
    return sums.withColumn("corr", clipped).drop("_varies", *moments)


def histogram(df: DataFrame, col: str, edges: Sequence[float], by: str) -> DataFrame:
    """Counts per group over fixed bins, with shares and cumulative percent.

    For edge ``e > edges[0]`` the count is of ``prev <= x < e``; the last bin also
    takes ``x == edges[-1]``; edge ``edges[0]`` has count 0. ``share`` divides by all
    rows of the group; ``cumulative_percent`` by the in-range rows.
    """
    lo, hi = edges[0], edges[-1]
    x = F.col(col)
    bin_edge = F.when(x == hi, F.lit(hi))
    for prev, e in zip(edges[:-1], edges[1:]):
        bin_edge = bin_edge.when((x >= prev) & (x < e), F.lit(e))
    binned = df.select(F.col(by).alias("set_name"), bin_edge.cast("int").alias("edge"))
    totals = binned.groupBy("set_name").agg(
        F.count(F.lit(1)).alias("_all"), F.count("edge").alias("_in_range")
    )
    counts = binned.where(F.col("edge").isNotNull()).groupBy("set_name", "edge").agg(F.count(F.lit(1)).alias("count"))
    grid = totals.select("set_name", "_all", "_in_range", F.explode(F.array(*[F.lit(int(e)) for e in edges])).alias("edge"))
    out = grid.join(counts, ["set_name", "edge"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    w = Window.partitionBy("set_name").orderBy("edge").rowsBetween(Window.unboundedPreceding, 0)
    return out.select(
        "set_name", "edge", "count",
        (F.col("count") / F.col("_all")).alias("share"),
        F.when(F.col("_in_range") > 0, 100.0 * F.sum("count").over(w) / F.col("_in_range")).alias("cumulative_percent"),
    )


def feature_target_profile(df: DataFrame, features: Sequence[str], target: str = "target", label: str = "label") -> DataFrame:
    """Per feature and equal-width bin (10 bins between min and max): rows, mean target, bad share."""
    long = df.select(
        target, label,
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])).alias("_f"),
    ).select("_f.feature", "_f.x", target, label).where(F.col("x").isNotNull())
    ranges = long.groupBy("feature").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    joined = long.join(F.broadcast(ranges), "feature")
    width = F.col("hi") - F.col("lo")
    b = F.when(width == 0, F.lit(0)).when(F.col("x") == F.col("hi"), F.lit(9)).otherwise(
        F.floor(10 * (F.col("x") - F.col("lo")) / width)
    ).cast("int")
    binned = joined.withColumn("bin", b)
    return binned.groupBy("feature", "bin").agg(
        (F.first("lo") + F.col("bin") * (F.first("hi") - F.first("lo")) / 10).alias("bin_lower"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(target).alias("mean_target"),
        F.avg(F.when(F.col(label) == 0, 1.0).otherwise(0.0)).alias("bad_share"),
    )


def nearest_rank_percentiles(df: DataFrame, keys: Sequence[str], col: str, qs: Sequence[float], where: Column | None = None) -> DataFrame:
    """Exact nearest-rank percentiles (the lower value at rank ``ceil(q * n)``) per key.

    ``percentile_disc`` is the nearest-rank definition; columns are named
    ``p50``, ``p90`` ... from ``q``.
    """
    data = df if where is None else df.where(where)
    exprs = [
        F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {col})").alias(f"p{int(round(q * 100)):02d}")
        for q in qs
    ]
    return data.groupBy(*keys).agg(*exprs)


def linear_quartile_edges(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Quartile edges q1, q2, q3 with linear interpolation between order statistics."""
    return df.groupBy(*keys).agg(
        F.percentile(col, [0.25, 0.5, 0.75]).alias("_q")
    ).select(*keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q2"), F.col("_q")[2].alias("q3"))
