"""Jobs over the reading tables and the grid state of the converting line and machines.

Every ``*_job(spark, root)`` reads the plant tables under ``root`` and returns a
lazy DataFrame with the job's documented columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondline.functions.timegrid import floor_bucket, in_window, micros, from_micros, round_bucket
from bondline.functions.values import nan_to_null, strip_text, to_number
from bondline.operators.readings import (
    catalogue_tags,
    distinct_readings,
    named_readings,
    scan_historian,
    scan_tag_readings,
    side_readings_parsed,
    typed_readings,
)
from bondline.operators.timeseries import asof_latest, bucket_avg, forward_fill, merge_on_keys, minutes_since_events
from bondline.plans import converting as cv
from bondline.plans import machines as pm
from bondline.plans.weather import parse_daily_weather, upsample_daily
from bondline.settings import CONVERTING_LINE, DEFAULT_WINDOW, PAPER_MACHINES, QUALITY_LIMIT
from bondline.session import warehouse_dir
from bondline.sources.store import commit_and_read, dataset_folder
from bondline.sources.tables import PlantTables

KEYS = ["site", "bucket"]
HEADBOX_SERIES = "PM3.HBX_PRS.PV"


def time_spine_job(spark: SparkSession, root: str) -> DataFrame:
    """Every 15-minute grid bucket of the study window for every mill."""
    return cv.site_spine(PlantTables(spark, root))


def scan_tag_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct converting-line centerline readings of its catalogued process tags in the window."""
    t = PlantTables(spark, root)
    tags = catalogue_tags(t.tag_catalogue, CONVERTING_LINE, "process")
    return scan_tag_readings(t.process_readings, [CONVERTING_LINE], tags).select(
        "reading_id", "site", "var_id", "result_on", "result"
    )


def scan_historian_job(spark: SparkSession, root: str) -> DataFrame:
    """PM3 headbox pressure from the historian, shaped like tag readings."""
    return scan_historian(PlantTables(spark, root).historian, HEADBOX_SERIES)


def name_tags_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct process reading with the shared measure name of its line-specific tag."""
    t = PlantTables(spark, root)
    readings = distinct_readings(t.process_readings, ["pl_desc", "var_id"])
    return named_readings(readings, t.tag_catalogue, "process").select("reading_id", "pl_desc", "var_id", "name")


def route_by_tag_job(spark: SparkSession, root: str) -> DataFrame:
    """Side uploads with a role from the catalogue: lot, event, numeric or unknown."""
    t = PlantTables(spark, root)
    side = named_readings(t.side_readings, t.tag_catalogue, "side")
    role = (
        F.when(F.col("name").isNull(), "unknown")
        .when(F.col("name") == "Lot", "lot")
        .when(F.col("name").isin("Glue Reservoir Cleaned", "Creper Blade Change", "Cleaning Blade Change"), "event")
        .otherwise("numeric")
    )
    return side.select("result_on", "site", "pl_desc", "var_id", "result", role.alias("role"))


def sentinel_to_null_job(spark: SparkSession, root: str) -> DataFrame:
    """Converting-line lab lot records with the no-lot sentinel made null."""
    records = cv.converting_lot_records(PlantTables(spark, root), window=None)
    return records.select("reading_id", "site", "result_on", F.col("raw_lot").alias("lot"))


def assign_bucket_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct process reading in the window with its floored 15-minute bucket."""
    t = PlantTables(spark, root)
    readings = distinct_readings(t.process_readings.where(in_window("result_on", DEFAULT_WINDOW)), ["site", "result_on"])
    return readings.select("reading_id", "site", floor_bucket("result_on").alias("bucket"))


def bucket_avg_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean of numeric readings per site, line, tag and bucket."""
    t = PlantTables(spark, root)
    readings = distinct_readings(
        t.process_readings.where(in_window("result_on", DEFAULT_WINDOW)),
        ["site", "pl_desc", "var_id", "result_on", "result"],
    ).withColumn("value", to_number("result"))
    return bucket_avg(readings, ["site", "pl_desc", "var_id"]).select(
        "site", "pl_desc", "var_id", "bucket", "n_numeric", "avg_value"
    )


def series_bucket_avg_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each historian series per site and bucket; exact copies count once."""
    h = PlantTables(spark, root).historian.where(in_window("ts", DEFAULT_WINDOW)).distinct()
    h = h.withColumn("value", nan_to_null("value_double"))
    return bucket_avg(h, ["site", "tag_name"], ts="ts", count_name="n").select(
        "site", "tag_name", "bucket", "n", "avg_value"
    )


def pivot_mean_job(spark: SparkSession, root: str) -> DataFrame:
    """Converting-line side measures wide on their raw time."""
    return cv.side_pivot_mean(PlantTables(spark, root)).select("site", "ts", *cv.SIDE_MEASURES)


def nearest_bucket_mean_job(spark: SparkSession, root: str) -> DataFrame:
    """Side measures per nearest bucket: a mean of per-time means."""
    wide = cv.side_pivot_mean(PlantTables(spark, root))
    return cv.nearest_bucket_mean(wide).select("site", "bucket", *cv.SIDE_MEASURES)


def mean_event_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and nearest bucket, the count and mean time of creper blade changes."""
    events = pm.side_events(PlantTables(spark, root), pm.CREPER_CHANGE).distinct()
    placed = events.withColumn("bucket", round_bucket("ts"))
    offset = micros("ts") - micros("bucket")
    agg = placed.groupBy("site", "machine", "bucket").agg(
        F.count(F.lit(1)).alias("events"), F.sum(offset).alias("_sum")
    )
    mean_offset = F.floor(F.col("_sum") / F.col("events")).cast("long")
    return agg.select(
        "site", "machine", "bucket", "events",
        from_micros(micros("bucket") + mean_offset).alias("event_time"),
    )


def densify_buckets_job(spark: SparkSession, root: str) -> DataFrame:
    """Every grid bucket of every mill with the converting line's process means (not filled)."""
    t = PlantTables(spark, root)
    spine = cv.site_spine(t)
    return spine.join(cv.process_means(t), KEYS, "left").select(*KEYS, *cv.PROCESS_MEASURES)


def aligned_sources(t: PlantTables) -> DataFrame:
    spine = cv.site_spine(t).withColumn("in_grid", F.lit(True))
    emboss = cv.lab_bucket_summary(t).select(*KEYS, "average_emboss").where(F.col("average_emboss").isNotNull())
    side = cv.nearest_bucket_mean(cv.side_pivot_mean(t), ["glue_solids"])
    merged = merge_on_keys([spine, cv.process_means(t), emboss, side], KEYS, cluster_by=["site"])
    return merged.withColumn("in_grid", F.coalesce(F.col("in_grid"), F.lit(False)))


ALIGNED = ["glue_flow", "glue_temp", "line_speed", "average_emboss", "glue_solids"]


def align_outer_job(spark: SparkSession, root: str) -> DataFrame:
    """Process, lab and side bucket series of the converting line aligned on every bucket any has."""
    return aligned_sources(PlantTables(spark, root)).select(*KEYS, *ALIGNED, "in_grid")


def forward_fill_job(spark: SparkSession, root: str) -> DataFrame:
    """The aligned converting-line measures carried forward per mill."""
    aligned = aligned_sources(PlantTables(spark, root))
    return forward_fill(aligned, ["site"], "bucket", ALIGNED).select(*KEYS, *ALIGNED)


def last_lot_per_bucket_job(spark: SparkSession, root: str) -> DataFrame:
    """Per mill and bucket, the lot of the last converting-line lot record (null if none named)."""
    return cv.last_lot_per_bucket(PlantTables(spark, root))


def minutes_since_pass_job(spark: SparkSession, root: str) -> DataFrame:
    """Minutes since the glue reservoir last passed a cleaning check, per grid bucket."""
    t = PlantTables(spark, root)
    clock = minutes_since_events(cv.site_spine(t), cv.glue_passes(t), ["site"])
    return clock.where(F.col("minutes").isNotNull())


def minutes_since_reading_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning blade life per machine and grid bucket."""
    return pm.blade_life(PlantTables(spark, root)).select("site", "machine", "bucket", "minutes")


def minutes_since_event_job(spark: SparkSession, root: str) -> DataFrame:
    """Creper blade life per machine and grid bucket."""
    return pm.minutes_since_creper_change(PlantTables(spark, root)).select("site", "machine", "bucket", "minutes")


def lot_log_job(spark: SparkSession, root: str) -> DataFrame:
    """All paper-machine lot records, floored process and rounded side records."""
    return pm.lot_log(PlantTables(spark, root)).select("site", "machine", "lot", "made_bucket", "origin")


def state_folder(spark: SparkSession, root: str) -> str:
    return dataset_folder(warehouse_dir(spark), root) + "/state"


CONVERTING_STATE_COLUMNS = [
    "site", "bucket", "glue_flow", "glue_temp", "line_speed", "glue_solids", "average_emboss",
    "minutes_since_clean", "lot", "target", "target_stddev",
]


def converting_line_state_job(spark: SparkSession, root: str, tables: PlantTables | None = None) -> DataFrame:
    """Filled converting-line state per mill and grid bucket, persisted by site."""
    state = cv.converting_line_state(tables or PlantTables(spark, root)).select(*CONVERTING_STATE_COLUMNS)
    return commit_and_read(state, state_folder(spark, root) + "/converting_line_state", ("site",))


LOT_STATE_COLUMNS = ["site", "machine", "lot", "made_bucket", *pm.STATE_COLUMNS]


def paper_machine_lot_state_job(spark: SparkSession, root: str, tables: PlantTables | None = None) -> DataFrame:
    """Every paper-machine lot record with the machine's filled state, persisted by site."""
    state = pm.paper_machine_lot_state(tables or PlantTables(spark, root)).select(*LOT_STATE_COLUMNS)
    return commit_and_read(state, state_folder(spark, root) + "/paper_machine_lot_state", ("site",))


def machine_state_grid_job(spark: SparkSession, root: str) -> DataFrame:
    """Filled paper-machine measures and blade clocks on every grid bucket, per mill and machine."""
    state = pm.machine_state_grid(PlantTables(spark, root))
    return state.select("site", "machine", "bucket", *[c for c in pm.STATE_COLUMNS])


def unify_target_job(spark: SparkSession, root: str) -> DataFrame:
    """One bond-strength target and spread per tested bucket and complete protocol."""
    return cv.unify_target(cv.lab_bucket_summary(PlantTables(spark, root)))


def asof_align_job(spark: SparkSession, root: str) -> DataFrame:
    """Each bond test with the latest earlier-or-same-bucket process means and their buckets."""
    t = PlantTables(spark, root)
    tests = cv.unify_target(cv.lab_bucket_summary(t))
    measures = list(cv.PROCESS_MEASURES)
    latest = asof_latest(tests, cv.process_means(t), ["site"], measures, with_source_bucket=True)
    out = tests.join(latest, KEYS, "left")
    cols = [c for m in measures for c in (m, f"{m}_from")]
    return out.select(*KEYS, "protocol", "target", *cols)


def upsample_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily humidity spread onto the grid, missing days inheriting the day before."""
    return upsample_daily(parse_daily_weather(PlantTables(spark, root).daily_weather))


def one_hot_machine_job(spark: SparkSession, root: str) -> DataFrame:
    """Lot records with one 0/1 column per paper machine."""
    lots = pm.lot_log(PlantTables(spark, root))
    dummies = {m.lower(): F.col("machine").eqNullSafe(m).cast("int") for m in PAPER_MACHINES}
    return lots.select("site", "lot", "made_bucket", "machine").withColumns(dummies)


def distinct_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Side uploads with exact duplicate rows removed."""
    return PlantTables(spark, root).side_readings.distinct()


def quality_label_job(spark: SparkSession, root: str) -> DataFrame:
    """Each unified bond test labelled good (1) above the limit, else bad (0)."""
    from bondline.plans.features import label_expr

    tests = cv.unify_target(cv.lab_bucket_summary(PlantTables(spark, root)))
    return tests.select(*KEYS, "protocol", "target", label_expr().alias("label"))


def count_matching_job(spark: SparkSession, root: str) -> DataFrame:
    """Per mill: bond tests, tests after the start of 2023 and tests at or below the limit."""
    tests = cv.unify_target(cv.lab_bucket_summary(PlantTables(spark, root)))
    return tests.groupBy("site").agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_if(F.col("bucket") > F.lit("2023-01-01 00:00:00").cast("timestamp_ntz")).alias("tests_after_2023"),
        F.count_if(F.col("target") <= QUALITY_LIMIT).alias("at_or_below_limit"),
    )
