"""The converting line: bucket means, bond-test targets, running lot and glue clock.

Everything is computed per mill (``site``) on the 15-minute grid. Reading
tables are scanned once per job with the line, tag and time predicates pushed
to Parquet; each source is reduced to one row per ``(site, bucket)`` by a
partial aggregation, the sources are stacked and collapsed once, and a single
window per site carries values forward.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondline.functions.rows import row_min, row_stddev
from bondline.functions.timegrid import clamp_min, floor_bucket, minutes_between, round_bucket
from bondline.functions.values import to_number
from bondline.operators.readings import lot_text, side_readings_parsed, typed_readings
from bondline.operators.timeseries import (
    assign_bucket,
    events_per_bucket,
    fill_grid,
    last_by,
    named_means,
    pivot_means,
    time_spine,
    together,
)
from bondline.settings import CONVERTING_LINE, DEFAULT_WINDOW, StudyWindow
from bondline.sources.tables import PlantTables

KEYS = ["site", "bucket"]

# Process measures of the converting line: output column -> catalogue name.
PROCESS_MEASURES = {"glue_flow": "Glue Flow", "glue_temp": "Glue Temp", "line_speed": "Line Speed"}

# Side-loaded measures of the converting line: output column -> catalogue name.
SIDE_MEASURES = {
    "glue_solids": "Glue Solids",
    "anilox_nip_os": "Anilox Nip OS",
    "anilox_nip_center": "Anilox Nip Center",
    "anilox_nip_ds": "Anilox Nip DS",
    "marrying_nip_avg": "Marrying Nip Avg",
    "pressure_nip_avg": "Pressure Nip Avg",
    "applicator_gap_avg": "Applicator Gap Avg",
}

# Bond-test inputs of the two lab protocols: output column -> catalogue name.
OLD_PROTOCOL = {
    "bond_test_average": "Bond Test Average",
    "bond_sheet_1": "Bond Sheet 1",
    "bond_sheet_2": "Bond Sheet 2",
    "bond_sheet_3": "Bond Sheet 3",
    "bond_sheet_4": "Bond Sheet 4",
}
NEW_PROTOCOL = {
    "pos_a_bond_average": "Pos A Bond Average",
    "pos_b_bond_average": "Pos B Bond Average",
    "pos_c_bond_average": "Pos C Bond Average",
}
EMBOSS = {"average_emboss": "Emboss Average"}
GLUE_CLEANED = "Glue Reservoir Cleaned"


def sites(tables: PlantTables) -> DataFrame:
    """The mills: distinct sites of the process readings."""
    return tables.process_readings.select("site").distinct()


def site_spine(tables: PlantTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    return time_spine(sites(tables), window)


def process_means(
    tables: PlantTables, window: StudyWindow = DEFAULT_WINDOW, measures: Mapping[str, str] = PROCESS_MEASURES
) -> DataFrame:
    """Per (site, bucket) with readings: the mean of each of ``measures``."""
    readings = typed_readings(
        tables.process_readings, tables.tag_catalogue, "process", window,
        lines=[CONVERTING_LINE], names=list(measures.values()),
    )
    return pivot_means(assign_bucket(readings), KEYS, "name", "value", measures)


def lab_bucket_summary(tables: PlantTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per (site, bucket) with lab readings: emboss and bond-test means, last lot record.

    ``lot`` is the lot of the bucket's last Lot record by ``(result_on,
    reading_id)``, null when that record is the sentinel or empty;
    ``has_lot_record`` tells buckets with a record apart.
    """
    means = {**EMBOSS, **OLD_PROTOCOL, **NEW_PROTOCOL}
    readings = assign_bucket(typed_readings(
        tables.lab_readings, tables.tag_catalogue, "lab", window, lines=[CONVERTING_LINE], names=[*means.values(), "Lot"]
    ))
    aggs = named_means(means)
    lot_order = F.when(F.col("is_lot"), F.struct("result_on", "reading_id"))
    aggs += [
        F.max_by(lot_text(F.col("result_text")), lot_order).alias("lot"),
        F.max(F.col("is_lot")).alias("has_lot_record"),
    ]
    named = readings.where(F.col("name").isNotNull())
    return together(named, KEYS, "name", "value", "is_lot", "result_text", "result_on", "reading_id").groupBy(*KEYS).agg(*aggs)


def all_present(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def unify_target(lab_summary: DataFrame) -> DataFrame:
    """One row per complete protocol in a bucket: ``site, bucket, protocol, target, target_stddev``.

    Old protocol: the reported average with the spread of four sheets. New
    protocol: the smallest of three position averages with their spread.
    """
    old_cols = list(OLD_PROTOCOL)
    new_cols = list(NEW_PROTOCOL)
    old = lab_summary.where(all_present(old_cols)).select(
        *KEYS,
        F.lit("old").alias("protocol"),
        F.col("bond_test_average").alias("target"),
        row_stddev(*old_cols[1:]).alias("target_stddev"),
    )
    new = lab_summary.where(all_present(new_cols)).select(
        *KEYS,
        F.lit("new").alias("protocol"),
        row_min(*new_cols).alias("target"),
        row_stddev(*new_cols).alias("target_stddev"),
    )
    return old.unionByName(new)


def with_bucket_target(lab_summary: DataFrame) -> DataFrame:
    """Adds ``protocol``, ``target`` and ``target_stddev`` of tested buckets, by the old protocol when both are complete."""
    old, new = all_present(OLD_PROTOCOL), all_present(NEW_PROTOCOL)
    return lab_summary.withColumns({
        "protocol": F.when(old, "old").when(new, "new"),
        "target": F.when(old, F.col("bond_test_average")).when(new, row_min(*NEW_PROTOCOL)),
        "target_stddev": F.when(old, row_stddev(*list(OLD_PROTOCOL)[1:])).when(new, row_stddev(*NEW_PROTOCOL)),
    })


def bucket_target(lab_summary: DataFrame) -> DataFrame:
    """One target per tested bucket, the old protocol when both are complete."""
    tested = with_bucket_target(lab_summary).where(F.col("protocol").isNotNull())
    return tested.select(*KEYS, "protocol", "target", "target_stddev")


def side_pivot_mean(tables: PlantTables) -> DataFrame:
    """Converting-line side measures wide on their raw time: one row per (site, ts).

    Exact copies are removed first so a copied row cannot weigh twice in a mean.
    """
    side = side_readings_parsed(tables.side_readings.distinct(), tables.tag_catalogue, [CONVERTING_LINE], list(SIDE_MEASURES.values()))
    rows = side.where(F.col("ts").isNotNull()).withColumn("value", to_number("result"))
    aggs = [F.avg(F.when(F.col("name") == n, F.col("value"))).alias(c) for c, n in SIDE_MEASURES.items()]
    return rows.groupBy("site", "ts").agg(*aggs)


def nearest_bucket_mean(wide: DataFrame, columns=tuple(SIDE_MEASURES)) -> DataFrame:
    """Averages per-time rows per nearest bucket (halves to even): a mean of means."""
    return (
        wide.withColumn("bucket", round_bucket("ts"))
        .groupBy(*KEYS)
        .agg(*[F.avg(c).alias(c) for c in columns])
    )


def glue_passes(tables: PlantTables) -> DataFrame:
    """Passed glue-reservoir checks placed at their nearest bucket: ``site, bucket, event_ts``.

    Only the exact text 'Pass' counts; a bucket keeps its latest pass time.
    """
    side = side_readings_parsed(tables.side_readings, tables.tag_catalogue, [CONVERTING_LINE], [GLUE_CLEANED])
    passes = side.where((F.col("result") == "Pass") & F.col("ts").isNotNull())
    return events_per_bucket(passes, ["site"], "ts", how="round")


def converting_line_state(
    tables: PlantTables,
    window: StudyWindow = DEFAULT_WINDOW,
    process: Mapping[str, str] = PROCESS_MEASURES,
    side_measures: Sequence[str] = ("glue_solids",),
) -> DataFrame:
    """Filled state of the converting line per (site, grid bucket).

    Columns: those of ``process`` and ``side_measures``, average_emboss,
    minutes_since_clean, lot, target, target_stddev. Measures and the running
    lot are carried forward; target and its spread are not.
    """
    lab = with_bucket_target(lab_bucket_summary(tables, window))
    side = nearest_bucket_mean(side_pivot_mean(tables), side_measures)
    measures = [*process, *side_measures, "average_emboss"]
    known = [
        process_means(tables, window, process),
        lab.select(*KEYS, "average_emboss", "lot", "target", "target_stddev"),
        side,
        glue_passes(tables).withColumnRenamed("event_ts", "_pass_ts"),
    ]
    filled = fill_grid(known, sites(tables), [*measures, "lot", "_pass_ts"], window, momentary=["target", "target_stddev"])
    return filled.select(
        *KEYS,
        *measures,
        clamp_min(minutes_between("_pass_ts", "bucket")).alias("minutes_since_clean"),
        "lot", "target", "target_stddev",
    )


def converting_lot_records(tables: PlantTables, window: StudyWindow | None = DEFAULT_WINDOW) -> DataFrame:
    """Distinct lab Lot records of the converting line: reading_id, site, result_on, entry_on, lot."""
    readings = typed_readings(
        tables.lab_readings, tables.tag_catalogue, "lab", window, lines=[CONVERTING_LINE], names=["Lot"],
        keep=["reading_id", "result_on", "entry_on", "site", "pl_desc", "var_id", "result"],
    )
    return readings.where(F.col("is_lot")).select(
        "reading_id", "site", "result_on", "entry_on",
        lot_text(F.col("result_text")).alias("lot"),
        lot_text(F.col("result")).alias("raw_lot"),
    )


def last_lot_per_bucket(tables: PlantTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per (site, bucket) with a Lot record: the lot of the last record (null if it names none)."""
    records = converting_lot_records(tables, window).withColumn("bucket", floor_bucket("result_on"))
    return records.groupBy(*KEYS).agg(last_by(F.col("raw_lot"), "result_on", "reading_id").alias("lot"))


def used_lot_records(tables: PlantTables) -> DataFrame:
    """Distinct converting-line lab lot records naming a lot (sentinel and null removed), any time."""
    return converting_lot_records(tables, window=None).where(F.col("lot").isNotNull())
