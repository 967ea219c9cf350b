"""How plant measures have shifted between two periods, from stored daily summaries.

A summary holds the count of a tag's readings on one day and a quantile sketch of their values. Sketches of
any days can be merged, so readings are read once, and every further pair of periods costs a pass over
the summaries only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondline.functions.values import to_number
from bondline.operators.readings import distinct_readings
from bondline.session import warehouse_dir
from bondline.settings import DEFAULT_WINDOW, VALIDATION_CUTOFF
from bondline.sources.store import commit_and_read, content_identity, dataset_folder, read_current
from bondline.sources.tables import PlantTables

TAG = ["site", "pl_desc", "var_id"]
#: Size of a sketch: up to this many values it is exact; beyond, ranks are off by about 0.4 % of the count.
SKETCH_SIZE = 800
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

Period = tuple[dt.date, dt.date]
DAY = dt.timedelta(days=1)
BASE: Period = (DEFAULT_WINDOW.start.date(), VALIDATION_CUTOFF.date() - DAY)
RECENT: Period = (VALIDATION_CUTOFF.date(), DEFAULT_WINDOW.end.date() - DAY)


def daily_summaries(tables: PlantTables) -> DataFrame:
    """Per tag and day of ``result_on``: the count and a sketch of all process and lab readings that are numbers.

    A replayed reading counts once. Readings without a time are left out.
    """
    readings = [distinct_readings(t, [*TAG, "result_on", "result"]) for t in (tables.process_readings, tables.lab_readings)]
    values = readings[0].unionByName(readings[1]).select(*TAG, F.to_date("result_on").alias("day"), to_number("result").alias("value"))
    return values.dropna(subset=["day", "value"]).groupBy(*TAG, "day").agg(
        F.count("value").alias("rows"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")
    )


def stored_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The daily summaries of the present input: made and stored once, then read."""
    folder = f"{dataset_folder(warehouse_dir(spark), root)}/daily_summaries-{content_identity(spark, root)}-{SKETCH_SIZE}"
    stored = read_current(spark, folder)
    return commit_and_read(daily_summaries(PlantTables(spark, root)), folder) if stored is None else stored


def measure_drift(summaries: DataFrame, base: Period = BASE, recent: Period = RECENT) -> DataFrame:
    """Counts and quartiles of each tag in two periods (first and last day), and the shift of its median.

    The shift is in units of the base period's distance between quartiles. Periods may overlap. A tag without
    readings in one of them has a count of 0 and no quartiles there.
    """
    periods = {"base": F.col("day").between(*map(F.lit, base)), "recent": F.col("day").between(*map(F.lit, recent))}
    merged = summaries.where(periods["base"] | periods["recent"]).groupBy(*TAG).agg(*(
        column for name, inside in periods.items() for column in (
            F.coalesce(F.sum(F.when(inside, F.col("rows"))), F.lit(0)).alias(f"{name}_rows"),
            F.kll_merge_agg_double(F.when(inside, F.col("sketch")), SKETCH_SIZE).alias(f"{name}_sketch"),
        )
    ))
    quartiles = merged.select(*TAG, "base_rows", "recent_rows", *(
        F.when(F.col(f"{name}_rows") > 0, F.kll_sketch_get_quantile_double(f"{name}_sketch", F.lit(q))).alias(f"{name}_{p}")
        for name in periods for p, q in QUARTILES.items()
    ))
    shift = F.try_divide(F.col("recent_p50") - F.col("base_p50"), F.col("base_p75") - F.col("base_p25"))
    return quartiles.withColumn("shift", shift)


def measure_drift_report_job(spark: SparkSession, root: str, base: Period = BASE, recent: Period = RECENT) -> DataFrame:
    """Which plant measures have shifted since the classifier's training data, or between any two periods."""
    return measure_drift(stored_summaries(spark, root), base, recent)
