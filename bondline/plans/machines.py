"""Paper machines: lot records, filled machine state and blade clocks at each lot.

A lot's making conditions are an as-of lookup: for each lot record, the latest
bucket at or before its made bucket with a value, per measure and machine.
Lot records are reduced to distinct probe buckets first, so the carry-forward
window per ``(site, machine)`` holds at most one row per grid bucket however
many times a lot is recorded; records are joined back on the probe bucket.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondline.functions.timegrid import (
    clamp_min,
    floor_bucket,
    in_window,
    minutes_between,
    on_grid,
    round_bucket,
)
from bondline.functions.values import nan_to_null, strip_text
from bondline.operators.readings import side_readings_parsed, typed_readings
from bondline.operators.timeseries import (
    asof_latest,
    assign_bucket,
    events_per_bucket,
    fill_grid,
    minutes_since_events,
    named_means,
    time_spine,
    together,
)
from bondline.plans.converting import sites
from bondline.settings import DEFAULT_WINDOW, PAPER_MACHINES, StudyWindow
from bondline.sources.tables import PlantTables

MKEYS = ["site", "machine"]

# Process measures of the paper machines: output column -> catalogue name.
PROCESS_MEASURES = {
    "reel_moisture": "Reel Moisture",
    "pct_refined": "% Refined",
    "pct_broke": "% Broke",
    "kymene": "Kymene",
    "cmc": "CMC",
    "headbox_pressure": "Headbox Pressure",
    "pct_euc": "% Euc",
}
# Lab measures of the paper machines: output column -> catalogue name.
LAB_MEASURES = {"wet_burst": "Wet Burst", "caliper_a": "Caliper A Roll", "caliper_b": "Caliper B Roll"}
# The measures of a machine's state, by the table that they are read from.
MEASURES = {"process": PROCESS_MEASURES, "lab": LAB_MEASURES}
# Historian series standing in for a process measure on one machine.
HISTORIAN_SERIES = {"PM3.HBX_PRS.PV": ("PM3", "Headbox Pressure")}

CREPER_CHANGE = "Creper Blade Change"
BLADE_CHANGE = "Cleaning Blade Change"

STATE_COLUMNS = [
    "reel_moisture", "pct_refined", "pct_broke", "pct_unrefined", "kymene", "cmc",
    "wet_burst", "caliper_a", "caliper_b", "headbox_pressure",
    "minutes_since_creper_change", "blade_life_minutes",
]


def site_machines(tables: PlantTables, machines=PAPER_MACHINES) -> DataFrame:
    return sites(tables).select("site", F.explode(F.array(*[F.lit(m) for m in machines])).alias("machine"))


def machine_spine(tables: PlantTables, machines=PAPER_MACHINES, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    return time_spine(site_machines(tables, machines), window)


def lot_log(tables: PlantTables, machines=PAPER_MACHINES, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Paper-machine lot records: floored process records plus rounded side records.

    Columns: site, machine, lot, made_bucket, origin, reading_id (process only),
    result_on, prod_code (process only). Duplicates are kept.
    """
    process = typed_readings(
        tables.process_readings, tables.tag_catalogue, "process", window, lines=machines, names=["Lot"],
        keep=["reading_id", "result_on", "site", "pl_desc", "var_id", "result", "prod_code"],
    ).where(F.col("is_lot"))
    process = process.select(
        "site",
        F.col("pl_desc").alias("machine"),
        strip_text("result").alias("lot"),
        floor_bucket("result_on").alias("made_bucket"),
        F.lit("process").alias("origin"),
        "reading_id",
        "result_on",
        "prod_code",
    )
    side = side_readings_parsed(tables.side_readings, tables.tag_catalogue, machines, ["Lot"]).where(F.col("ts").isNotNull())
    side = side.select(
        "site",
        F.col("pl_desc").alias("machine"),
        strip_text("result").alias("lot"),
        round_bucket("ts").alias("made_bucket"),
        F.lit("side").alias("origin"),
        F.lit(None).cast("long").alias("reading_id"),
        F.col("ts").alias("result_on"),
        F.lit(None).cast("string").alias("prod_code"),
    ).where(on_grid("made_bucket", window))
    return process.unionByName(side).where(F.col("lot").isNotNull())


def machine_bucket_means(
    tables: PlantTables, machines=PAPER_MACHINES, window: StudyWindow = DEFAULT_WINDOW,
    measures: Mapping[str, Mapping[str, str]] = MEASURES,
) -> DataFrame:
    """Per (site, machine, bucket) with readings: process, lab and historian means."""
    process = typed_readings(
        tables.process_readings, tables.tag_catalogue, "process", window, lines=machines,
        names=list(measures["process"].values()),
    ).select("site", F.col("pl_desc").alias("machine"), "result_on", "name", "value")
    lab = typed_readings(
        tables.lab_readings, tables.tag_catalogue, "lab", window, lines=machines,
        names=list(measures["lab"].values()),
    ).select("site", F.col("pl_desc").alias("machine"), "result_on", "name", "value")
    series = []
    for tag_name, (machine, name) in HISTORIAN_SERIES.items():
        h = tables.historian.where((F.col("tag_name") == tag_name) & in_window("ts", window))
        h = h.select("site", "ts", nan_to_null("value_double").alias("value")).distinct()
        series.append(h.select(
            "site", F.lit(machine).alias("machine"), F.col("ts").alias("result_on"),
            F.lit(name).alias("name"), "value",
        ))
    rows = process.unionByName(lab)
    for h in series:
        rows = rows.unionByName(h)
    columns = {**measures["process"], **measures["lab"]}
    keys = [*MKEYS, "bucket"]
    return together(assign_bucket(rows), keys, "name", "value").groupBy(*keys).agg(*named_means(columns))


def side_events(tables: PlantTables, name: str, machines=PAPER_MACHINES) -> DataFrame:
    side = side_readings_parsed(tables.side_readings, tables.tag_catalogue, machines, [name])
    return side.where(F.col("ts").isNotNull()).select("site", F.col("pl_desc").alias("machine"), "ts")


def creper_changes(tables: PlantTables, machines=PAPER_MACHINES) -> DataFrame:
    """Creper blade changes at their nearest bucket, latest time kept: site, machine, bucket, event_ts."""
    return events_per_bucket(side_events(tables, CREPER_CHANGE, machines), MKEYS, "ts", how="round")


def blade_marks(tables: PlantTables, machines=PAPER_MACHINES) -> DataFrame:
    """Buckets (floored) holding a cleaning blade change reading: site, machine, bucket, event_ts=bucket."""
    marks = side_events(tables, BLADE_CHANGE, machines).select(*MKEYS, floor_bucket("ts").alias("bucket")).distinct()
    return marks.withColumn("event_ts", F.col("bucket"))


def minutes_since_creper_change(tables: PlantTables, machines=PAPER_MACHINES, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    return minutes_since_events(machine_spine(tables, machines, window), creper_changes(tables, machines), MKEYS)


def blade_life(tables: PlantTables, machines=PAPER_MACHINES, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    return minutes_since_events(machine_spine(tables, machines, window), blade_marks(tables, machines), MKEYS, clamp=False)


def machine_series(
    tables: PlantTables, machines=PAPER_MACHINES, window: StudyWindow = DEFAULT_WINDOW,
    measures: Mapping[str, Mapping[str, str]] = MEASURES,
) -> DataFrame:
    """What is known per (site, machine, bucket): measure means, the latest creper change time and the
    blade-change bucket placed there, in a row each. Carrying them forward brings them together."""
    means = machine_bucket_means(tables, machines, window, measures)
    clocks = (
        creper_changes(tables, machines).withColumnRenamed("event_ts", "_creper_ts")
        .unionByName(blade_marks(tables, machines).withColumnRenamed("event_ts", "_blade_ts"), allowMissingColumns=True)
    )
    return means.unionByName(clocks, allowMissingColumns=True)


def carried_columns(series: DataFrame) -> list[str]:
    return [c for c in series.columns if c not in (*MKEYS, "bucket")]


def machine_clocks(carried: DataFrame) -> DataFrame:
    """Machine state from the measures and event times carried to each bucket: adds pct_unrefined and blade clocks."""
    return carried.select(
        *MKEYS, "bucket", *[c for c in carried_columns(carried) if not c.startswith("_")],
        (100 - F.col("pct_refined") - F.col("pct_broke")).alias("pct_unrefined"),
        clamp_min(minutes_between("_creper_ts", "bucket")).alias("minutes_since_creper_change"),
        minutes_between("_blade_ts", "bucket").alias("blade_life_minutes"),
    )


def filled_state(series: DataFrame, probes: DataFrame) -> DataFrame:
    """Machine state at each probe bucket: measures carried forward, pct_unrefined and blade clocks."""
    return machine_clocks(asof_latest(probes, series, MKEYS, carried_columns(series)))


def machine_state_grid(tables: PlantTables, machines=PAPER_MACHINES, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Filled paper-machine state on every grid bucket of every mill and machine."""
    series = machine_series(tables, machines, window)
    return machine_clocks(fill_grid([series], site_machines(tables, machines), carried_columns(series), window))


def paper_machine_lot_state(
    tables: PlantTables, machines=PAPER_MACHINES, window: StudyWindow = DEFAULT_WINDOW, extra=("pct_euc",),
    measures: Mapping[str, Mapping[str, str]] = MEASURES,
) -> DataFrame:
    """Every lot record with its machine's filled state and blade clocks at the made bucket.

    ``extra`` names the columns of ``measures`` to return besides ``STATE_COLUMNS``.
    """
    lots = lot_log(tables, machines, window)
    probes = lots.select(*MKEYS, F.col("made_bucket").alias("bucket"))
    state = filled_state(machine_series(tables, machines, window, measures), probes).withColumnRenamed("bucket", "made_bucket")
    joined = lots.join(state, [*MKEYS, "made_bucket"], "left")
    return joined.select(*MKEYS, "lot", "made_bucket", "origin", "reading_id", "prod_code", *STATE_COLUMNS, *extra)
