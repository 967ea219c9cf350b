"""Daily humidity: typed days, the grid upsample and humid-exposure prefix sums.

The weather table is regional and shared by all mills; its grid is bounded by
the study window (54,241 buckets), so grid-level windows over it are small by
construction and the prefix-sum table can be broadcast to the lot pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondline.functions.timegrid import ts_lit
from bondline.functions.values import parse_day, to_number
from bondline.settings import DEFAULT_WINDOW, HUMID_AVG_LIMIT, StudyWindow


def parse_daily_weather(raw: DataFrame) -> DataFrame:
    """One row per day that a ``Date`` names, however it is written: ``day, max_rh, avg_rh, min_rh``."""
    return raw.select(
        parse_day("Date").alias("day"),
        to_number("Max").alias("max_rh"),
        to_number("Avg").alias("avg_rh"),
        to_number("Min").alias("min_rh"),
    ).where(F.col("day").isNotNull()).dropDuplicates(["day"])


def rejected_weather_days(raw: DataFrame) -> DataFrame:
    return raw.dropDuplicates(["Date"]).where(parse_day("Date").isNull()).withColumn(
        "reason", F.lit("bad_date")
    )


def upsample_daily(days: DataFrame, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Daily values on every grid bucket; missing days and blanks inherit the day before.

    Values change only at midnight, so carrying forward is done on the day
    calendar of the window (hundreds of rows) and each day is then expanded to
    its grid buckets.
    """
    spark = days.sparkSession
    first, last = window.start.date(), window.end.date()
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    in_range = days.where((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last)))
    joined = calendar.join(in_range, "day", "left")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = joined.withColumns(
        {c: F.last(c, ignorenulls=True).over(w) for c in ["max_rh", "avg_rh", "min_rh"]}
    )
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.least(
        day_start + F.expr(f"INTERVAL {24 * 60 - window.step_minutes} MINUTES"), ts_lit(window.end)
    )
    buckets = F.sequence(day_start, day_end, F.expr(f"INTERVAL {window.step_minutes} MINUTES"))
    return filled.select(F.explode(buckets).alias("bucket"), "max_rh", "avg_rh", "min_rh").where(
        F.col("bucket") >= ts_lit(window.start)
    )


def exposure_prefix(grid_weather: DataFrame, humid_limit: float = HUMID_AVG_LIMIT) -> DataFrame:
    """Per grid bucket: ``w`` = max_rh on humid days (avg_rh > limit) else 0, and its
    running sum ``c`` in exact decimal, so interval sums are exact differences."""
    w_expr = F.when(F.col("avg_rh") > humid_limit, F.coalesce(F.col("max_rh"), F.lit(0.0))).otherwise(0.0)
    w = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    return grid_weather.select(
        "bucket", w_expr.cast("decimal(30,6)").alias("w")
    ).withColumn("c", F.sum("w").over(w))


def interval_exposure(pairs: DataFrame, prefix: DataFrame, start: str = "made_bucket", end: str = "bucket") -> DataFrame:
    """Adds ``exposure``: the sum of ``w`` over grid buckets in ``[start, end]``, both included.

    Two equi-joins against the prefix table give ``c[end] - c[start] + w[start]``;
    an empty interval or no match gives 0. The prefix table has one row per grid
    bucket, a bound fixed by the study window, so it is broadcast.
    """
    p = F.broadcast(prefix)
    at_start = p.select(F.col("bucket").alias("_s"), (F.col("c") - F.col("w")).alias("_c_before"))
    at_end = p.select(F.col("bucket").alias("_e"), F.col("c").alias("_c_end"))
    joined = (
        pairs.join(at_start, F.col(start) == F.col("_s"), "left")
        .join(at_end, F.col(end) == F.col("_e"), "left")
    )
    value = F.when(
        (F.col(start) <= F.col(end)) & F.col("_c_end").isNotNull() & F.col("_c_before").isNotNull(),
        (F.col("_c_end") - F.col("_c_before")).cast("double"),
    ).otherwise(F.lit(0.0))
    return joined.withColumn("exposure", value).drop("_s", "_c_before", "_e", "_c_end")
