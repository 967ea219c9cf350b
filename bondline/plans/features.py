"""Lot genealogy and the bond feature table.

Tested converting-line buckets are joined to every paper-machine record of
their running lot on ``(site, lot)``. A lot recorded many times fans out; the
join is an inner equi-join, so adaptive execution can split a hot lot's
partition (skew join) instead of leaving it to one task. Features are computed
per pair and then averaged per tested bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondline.functions.timegrid import minutes_between, ts_lit
from bondline.plans.converting import converting_line_state
from bondline.plans.machines import paper_machine_lot_state
from bondline.plans.weather import exposure_prefix, interval_exposure, parse_daily_weather, upsample_daily
from bondline.settings import (
    DEFAULT_WINDOW,
    MODEL_FEATURES,
    QUALITY_LIMIT,
    VALIDATION_CUTOFF,
    StudyWindow,
)
from bondline.sources.tables import PlantTables

FEATURE_TABLE_COLUMNS = [
    "site", "bucket", "split", "target", "target_stddev", "label",
    "storage_minutes", "pct_unrefined", "viscosity", "average_emboss",
    "minutes_since_clean", "humidity_exposure", "pairs",
]


def tested_buckets(state: DataFrame) -> DataFrame:
    return state.where(F.col("target").isNotNull() & F.col("lot").isNotNull())


def traced_pairs(
    tables: PlantTables, window: StudyWindow = DEFAULT_WINDOW, state: DataFrame | None = None, lots: DataFrame | None = None,
    tested: bool = True,
) -> DataFrame:
    """Every (tested bucket, lot record) pair with the bucket's converting-line state,
    the record's machine state and ``storage_minutes``; negative storage kept.

    Without ``tested``, all buckets with a running lot are traced.
    """
    state = converting_line_state(tables, window) if state is None else state
    lots = paper_machine_lot_state(tables, window=window) if lots is None else lots
    pairs = (tested_buckets(state) if tested else state.where(F.col("lot").isNotNull())).join(lots, ["site", "lot"], "inner")
    return pairs.withColumn("storage_minutes", minutes_between("made_bucket", "bucket"))


def weather_prefix(tables: PlantTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    return exposure_prefix(upsample_daily(parse_daily_weather(tables.daily_weather), window))


def with_exposure(pairs: DataFrame, tables: PlantTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    return interval_exposure(pairs, weather_prefix(tables, window))


def pct_unrefined() -> Column:
    return 100 - F.col("pct_refined") - F.col("pct_broke")


def viscosity() -> Column:
    return F.try_divide(F.col("glue_flow") * F.col("glue_solids"), F.col("glue_temp"))


def derived_features(pairs: DataFrame) -> DataFrame:
    """Per pair: pct_unrefined, wet_dry_strength, rolls_warm, viscosity, caliper_average, humidity.

    Null inputs give null; a zero divisor gives null, never infinity.
    """
    caliper_average = (F.col("caliper_a") + F.col("caliper_b")) / 2
    return pairs.withColumns({
        "pct_unrefined": pct_unrefined(),
        "wet_dry_strength": F.try_divide(F.col("kymene"), F.col("cmc")),
        "rolls_warm": F.when(F.col("minutes_since_clean") > 20, 1).otherwise(0),
        "viscosity": viscosity(),
        "caliper_average": caliper_average,
        "humidity": F.col("exposure") * (caliper_average + F.col("wet_burst") + F.col("reel_moisture")) / 10000,
    })


def label_expr(target: str = "target", limit: float = QUALITY_LIMIT):
    """1 (good) when the target is strictly above the limit, else 0 (NaN and the limit are bad)."""
    t = F.col(target)
    return F.when(t.isNotNull() & ~F.isnan(t) & (t > limit), 1).otherwise(0).cast("int")


def split_expr(bucket: str = "bucket", cutoff=VALIDATION_CUTOFF):
    return F.when(F.col(bucket) >= ts_lit(cutoff), "validation").otherwise("development")


def bond_feature_table(tables: PlantTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """One complete feature row per tested converting-line bucket."""
    return labelled_tests(bucket_features(traced_pairs(tables, window), tables, window))


def labelled_tests(per_bucket: DataFrame) -> DataFrame:
    """The tested ones of ``per_bucket`` as rows of the feature table."""
    return per_bucket.where(F.col("target").isNotNull()).withColumns({"label": label_expr(), "split": split_expr()}).select(*FEATURE_TABLE_COLUMNS)


def bucket_features(pairs: DataFrame, tables: PlantTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Features of traced ``pairs``, averaged per bucket and its one lot over those that are complete and not made after their use."""
    pairs = derived_features(with_exposure(pairs, tables, window))
    pairs = pairs.where(F.col("storage_minutes") >= 0).withColumn("humidity_exposure", F.col("humidity"))
    features = ["storage_minutes", "pct_unrefined", "viscosity", "average_emboss",
                "minutes_since_clean", "humidity_exposure"]
    complete = pairs.dropna(subset=features)
    return complete.groupBy("site", "bucket", "lot").agg(
        F.first("target").alias("target"),
        F.first("target_stddev").alias("target_stddev"),
        *[F.avg(c).alias(c) for c in features],
        F.count(F.lit(1)).alias("pairs"),
    )


def run_counter(pairs: DataFrame, score: str = "score", keys=("site",), order=("bucket", "made_bucket", "machine", "lot"),
                chunk: str = "bucket") -> DataFrame:
    """Adds ``built``: position since the last row whose score is exactly 0.

    Each zero opens a group counted from 0; rows before the first zero form a
    group too; null never opens one. The running position is computed in two
    levels so no window holds a whole key: rows are numbered within each
    ``chunk`` (a prefix of ``order``), chunk sizes and last zeros are carried
    across chunks in a window over the chunk summary, and joined back.
    """
    keys = list(keys)
    inner = [c for c in order if c != chunk]
    w_in = Window.partitionBy(*keys, chunk).orderBy(*inner)
    w_in_run = w_in.rowsBetween(Window.unboundedPreceding, 0)
    local = pairs.withColumn("_i", F.row_number().over(w_in) - 1)
    local = local.withColumn("_z", F.max(F.when(F.col(score) == 0, F.col("_i"))).over(w_in_run))
    summary = local.groupBy(*keys, chunk).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.when(F.col(score) == 0, F.col("_i"))).alias("_zc")
    )
    w_chunks = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_offset", F.coalesce(F.sum("_n").over(w_chunks), F.lit(0)))
    summary = summary.withColumn(
        "_zprev", F.max(F.col("_offset") + F.col("_zc")).over(w_chunks)
    ).select(*keys, chunk, "_offset", "_zprev")
    joined = local.join(summary, [*keys, chunk], "inner")
    pos = F.col("_offset") + F.col("_i")
    last_zero = F.coalesce(F.col("_offset") + F.col("_z"), F.col("_zprev"), F.lit(0))
    return joined.withColumn("built", (pos - last_zero).cast("long")).drop("_i", "_z", "_offset", "_zprev")


def buildup_score(pairs: DataFrame) -> DataFrame:
    """Adds the build-up ``score``; only whether it is zero matters downstream."""
    euc = F.col("pct_euc")
    score = (
        euc
        * F.when(F.col("minutes_since_clean") > 15, 1).otherwise(0)
        * F.when(euc > 40, 4).otherwise(1)
        * F.when(F.col("storage_minutes") > 840, 2).otherwise(1)
    )
    return pairs.withColumn("score", score.cast("double"))


def development_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col("split") == "development")


def model_columns() -> list[str]:
    return list(MODEL_FEATURES)
