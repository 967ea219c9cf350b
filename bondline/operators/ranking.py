"""Exact global ranks without a single-partition window.

A rank over a whole table is computed in two levels: rows are numbered within
chunks (a coarse, order-preserving key such as the day of a timestamp or the
high bits of a hash), the small table of chunk sizes is accumulated to
offsets, and offsets are joined back. No window ever holds more than one
chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def chunked_rank(
    df: DataFrame,
    order: Sequence[str | Column],
    chunk: Column,
    by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Adds a 0-based ``name`` in ``order`` within each ``by`` group, plus ``{name}_total``.

    ``chunk`` must be non-decreasing in ``order`` (e.g. ``to_date(first order column)``).
    """
    by = list(by)
    with_chunk = df.withColumn("_chunk", chunk)
    w_in = Window.partitionBy(*by, "_chunk").orderBy(*order)
    local = with_chunk.withColumn("_i", F.row_number().over(w_in) - 1)
    sizes = local.groupBy(*by, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    w_prev = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    offsets = sizes.withColumns({
        "_offset": F.coalesce(F.sum("_n").over(w_prev), F.lit(0)),
        f"{name}_total": F.sum("_n").over(w_all),
    }).drop("_n")
    joined = local.join(offsets, [*by, "_chunk"], "inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_i")).cast("long")).drop("_chunk", "_i", "_offset")


def hash_chunk(hash_col: Column, bits: int = 12) -> Column:
    """The top ``bits`` bits of a 32-bit draw: an order-preserving chunk for hash order."""
    return F.shiftright(hash_col, 32 - bits)


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value: str, qs: Sequence[float], names: Sequence[str], chunks: int = 256
) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics, per group.

    For ``q``: ``h = q * (n - 1)`` and the result is ``x[floor h] + (h - floor h) *
    (x[ceil h] - x[floor h])`` over the group's sorted non-null values. Equal
    values are counted first, so a frequent one is a single row from then on.
    The counts are summed within ranges of values, which hold about equally many
    distinct ones, and then between them; no window holds more than one range.
    ``by`` must name at least one grouping column.
    """
    by = list(by)
    data = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counts = data.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_n"))
    bounds = counts.groupBy(*by).agg(F.percentile_approx("_v", [i / chunks for i in range(1, chunks)], 10000).alias("_b"))
    # One row of boundaries per group: a few hundred numbers each, broadcast to the rows.
    placed = counts.join(F.broadcast(bounds), by, "inner")
    placed = placed.withColumn("_chunk", F.size(F.filter("_b", lambda b: b < F.col("_v")))).drop("_b")
    inside = Window.partitionBy(*by, "_chunk").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*by, "_chunk").agg(F.sum("_n").alias("_c")).select(
        *by, "_chunk", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"), F.sum("_c").over(Window.partitionBy(*by)).alias("_total")
    )
    # Each distinct value holds the 0-based ranks from _end - _n up to before _end.
    held = placed.withColumn("_end", F.sum("_n").over(inside)).join(offsets, [*by, "_chunk"], "inner")
    held = held.withColumn("_end", F.col("_end") + F.col("_offset"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_end") - F.col("_n") <= rank) & (rank < F.col("_end")), F.col("_v")))

    places = {name: F.lit(q) * (F.col("_total") - 1) for name, q in zip(names, qs)}
    picked = held.groupBy(*by).agg(
        F.first("_total").alias("_total"),
        *(at(rounded(h)).alias(f"{side}_{name}") for name, h in places.items() for side, rounded in (("_lo", F.floor), ("_hi", F.ceil))),
    )
    return picked.select(*by, *(
        (F.col(f"_lo_{name}") + (h - F.floor(h)) * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))).alias(name) for name, h in places.items()
    ))
