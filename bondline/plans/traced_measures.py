"""Every measure that can be traced to a bond test, and which of them go with weak bonds.

The table has one row per tested converting-line bucket: the line's state then, and the means over all
records of the running lot of the paper machine's state when the lot was made. The reports turn it into
long rows of one measure each, so that their aggregations don't grow with the number of measures.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bondline.functions.timegrid import ts_lit
from bondline.operators.profiling import correlations
from bondline.operators.ranking import exact_quantiles
from bondline.plans import converting as cv
from bondline.plans import features as fe
from bondline.plans import machines as pm
from bondline.plans.feature_jobs import feature_folder
from bondline.settings import DEFAULT_WINDOW, PAPER_MACHINES, QUALITY_LIMIT, VALIDATION_CUTOFF, StudyWindow
from bondline.sources.store import commit_and_read
from bondline.sources.tables import PlantTables

# All process measures of the converting line: output column -> catalogue name.
LINE_MEASURES = cv.PROCESS_MEASURES | {
    "applicator_gap_ds": "Applicator Gap DS",
    "applicator_gap_os": "Applicator Gap OS",
    "left_load_cell": "Left Load Cell",
    "right_load_cell": "Right Load Cell",
    "recal_gap_ds": "Recal Gap DS",
    "recal_gap_os": "Recal Gap OS",
    "unwind_tension": "Unwind Tension",
    "winder_tension": "Winder Tension",
}
# All measures of the paper machines: output column -> catalogue name.
MACHINE_MEASURES = {
    "process": pm.PROCESS_MEASURES | {
        "pct_nsk": "% NSK",
        "pct_ssk": "% SSK",
        "absorb_aid": "Absorb Aid",
        "emulsion": "Emulsion",
        "felt_vacuum": "Felt Vacuum",
        "press_draw": "Press Draw",
        "reel_draw": "Reel Draw",
        "reel_speed": "Reel Speed",
        "yankee_speed": "Yankee Speed",
        "yankee_to_reel_draw": "Yankee to Reel Draw",
    },
    "lab": pm.LAB_MEASURES | {
        "basis_weight": "Basis Weight",
        "stretch": "Stretch",
        "tensile_ratio": "Tensile Ratio",
        "tensiles": "Tensiles",
    },
}
CLOCKS = ["minutes_since_clean", "minutes_since_creper_change", "blade_life_minutes"]
DERIVED = ["storage_minutes", "pct_unrefined", "wet_dry_strength", "rolls_warm", "viscosity", "caliper_average", "humidity_exposure"]
MEASURES = sorted([
    *LINE_MEASURES, *cv.SIDE_MEASURES, "average_emboss", *MACHINE_MEASURES["process"], *MACHINE_MEASURES["lab"],
    *CLOCKS, *DERIVED, *(m.lower() for m in PAPER_MACHINES),
])


def traced_measure_table(tables: PlantTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """site, bucket, target, target_stddev, ``MEASURES`` and the number of ``pairs`` per tested bucket.

    Lots are traced as for the feature table, but pairs with missing measures stay: each measure is the mean
    of what is known. ``pm1`` to ``pm5`` are the shares of the lot's records by machine.
    """
    wide = [c for names in MACHINE_MEASURES.values() for c in names if c not in pm.STATE_COLUMNS]
    pairs = fe.traced_pairs(
        tables, window,
        state=cv.converting_line_state(tables, window, LINE_MEASURES, list(cv.SIDE_MEASURES)),
        lots=pm.paper_machine_lot_state(tables, window=window, extra=wide, measures=MACHINE_MEASURES),
    )
    pairs = fe.derived_features(fe.with_exposure(pairs, tables, window)).where(F.col("storage_minutes") >= 0)
    pairs = pairs.withColumnRenamed("humidity", "humidity_exposure")
    pairs = pairs.withColumns({m.lower(): (F.col("machine") == m).cast("int") for m in PAPER_MACHINES})
    return pairs.groupBy("site", "bucket").agg(
        F.first("target").alias("target"),
        F.first("target_stddev").alias("target_stddev"),
        *[F.avg(c).alias(c) for c in MEASURES],
        F.count(F.lit(1)).alias("pairs"),
    )


def traced_measure_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Every traced measure of each tested bucket, written as a table and returned as read back."""
    return commit_and_read(traced_measure_table(PlantTables(spark, root)), feature_folder(spark, root) + "/traced_measures")


def long_measures(table: DataFrame, digits: int | None = None) -> DataFrame:
    """(site, bucket, target, measure, value) for each non-null measure of the table."""
    value = {c: F.col(c) if digits is None else F.round(c, digits) for c in MEASURES}
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("measure"), v.alias("value")) for c, v in value.items())))
    return table.select("site", "bucket", "target", pairs.alias("_m")).select("site", "bucket", "target", "_m.*").where("value IS NOT NULL")


def measure_target_ranking(table: DataFrame) -> DataFrame:
    """All measures by how strongly they go with the bond target, with their means over bad and good tests.

    Correlations equal to nine decimals tie and go by name. Measures without one come last.
    """
    found = correlations(
        long_measures(table), ["measure"], "value", "target",
        F.avg(F.when(F.col("target") <= QUALITY_LIMIT, F.col("value"))).alias("mean_bad"),
        F.avg(F.when(F.col("target") > QUALITY_LIMIT, F.col("value"))).alias("mean_good"),
    )
    names = table.sparkSession.createDataFrame([(c,) for c in MEASURES], "measure string")
    strength = F.round(F.abs("corr"), 9).desc_nulls_last()
    return names.join(found, "measure", "left").select(
        "measure", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "corr", "mean_bad", "mean_good",
        F.row_number().over(Window.orderBy(strength, "measure")).alias("rank"),
    )


def measure_target_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """Which plant settings go with weak bonds, over all tests before the validation period."""
    return measure_target_ranking(traced_measure_table_job(spark, root).where(F.col("bucket") < ts_lit(VALIDATION_CUTOFF)))


def setting_pair_risk(table: DataFrame) -> DataFrame:
    """Share of bad tests for every two measures by their quartile bins, against either measure's bin alone.

    A value's bin is the number of its measure's quartiles strictly below it. Each test gives its bins once, as
    an array; every pair of places in it is counted by one aggregation.
    """
    long = long_measures(table, digits=6)
    edges = exact_quantiles(long, ["measure"], "value", [0.25, 0.5, 0.75], ["q1", "q2", "q3"])
    above = sum(F.when(F.col("value") > F.col(q), 1).otherwise(0) for q in ("q1", "q2", "q3"))
    binned = long.join(F.broadcast(edges), "measure").select("site", "bucket", "target", "measure", above.alias("bin"))  # a row per measure
    bad = F.max((F.col("target") <= QUALITY_LIMIT).cast("long")).alias("bad")
    tests = binned.groupBy("site", "bucket").agg(bad, F.map_from_entries(F.collect_list(F.struct("measure", "bin"))).alias("bins"))
    codes = {c: i for i, c in enumerate(MEASURES)}
    tests = tests.select("bad", F.array(*(F.col("bins")[c] for c in MEASURES)).alias("bins"))
    places = F.array(*(F.struct(F.lit(codes[a]).alias("a"), F.lit(codes[b]).alias("b")) for a, b in combinations(MEASURES, 2)))
    pairs = tests.select("bad", "bins", F.explode(places).alias("p")).select("bad", "p.*", F.col("bins")[F.col("p.a")].alias("bin_a"), F.col("bins")[F.col("p.b")].alias("bin_b"))
    counted = pairs.dropna().groupBy("a", "b", "bin_a", "bin_b").agg(F.count("*").alias("rows"), F.sum("bad").alias("bad_rows"))

    def alone(side: str):
        one = Window.partitionBy("a", "b", f"bin_{side}")
        return (F.sum("bad_rows").over(one) / F.sum("rows").over(one)).alias(f"share_{side}")

    names = F.array(*map(F.lit, MEASURES))
    shares = counted.select(
        names[F.col("a")].alias("measure_a"), "bin_a", names[F.col("b")].alias("measure_b"), "bin_b", "rows", "bad_rows",
        (F.col("bad_rows") / F.col("rows")).alias("bad_share"), alone("a"), alone("b"),
    )
    return shares.withColumn("excess", F.col("bad_share") - F.greatest("share_a", "share_b"))


def setting_pair_risk_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of settings that together go with weak bonds more often than either alone."""
    return setting_pair_risk(traced_measure_table_job(spark, root).where(F.col("bucket") < ts_lit(VALIDATION_CUTOFF)))
