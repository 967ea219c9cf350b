"""Jobs over lot genealogy and the bond feature table, and reports that profile it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bondline.functions.timegrid import ts_lit
from bondline.functions.values import strip_text
from bondline.operators.readings import typed_readings
from bondline.operators import profiling as pr
from bondline.plans import converting as cv
from bondline.plans import features as fe
from bondline.plans import machines as pm
from bondline.session import warehouse_dir
from bondline.settings import BAND_HI, BAND_LO, MODEL_FEATURES, PAPER_MACHINES
from bondline.sources.store import commit_and_read, dataset_folder, read_current
from bondline.sources.tables import PlantTables

PAIR_KEYS = ["site", "bucket", "lot", "machine", "made_bucket"]


def genealogy_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Each tested bucket's running lot traced to every paper-machine record of that lot."""
    pairs = fe.traced_pairs(PlantTables(spark, root))
    return pairs.select("site", "bucket", "lot", "machine", "made_bucket", "storage_minutes")


def interval_exposure_job(spark: SparkSession, root: str) -> DataFrame:
    """Humid-weather exposure of each traced lot between making and use."""
    t = PlantTables(spark, root)
    pairs = fe.with_exposure(fe.traced_pairs(t), t)
    return pairs.select(*PAIR_KEYS, "exposure")


def derive_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Derived process features per traced pair."""
    t = PlantTables(spark, root)
    pairs = fe.derived_features(fe.with_exposure(fe.traced_pairs(t), t))
    return pairs.select(*PAIR_KEYS, "pct_unrefined", "wet_dry_strength", "rolls_warm", "viscosity",
                        "caliper_average", "humidity")


def run_counter_job(spark: SparkSession, root: str) -> DataFrame:
    """Build-up counter over traced pairs, per mill in bucket order."""
    pairs = fe.buildup_score(fe.traced_pairs(PlantTables(spark, root)))
    counted = fe.run_counter(pairs)
    return counted.select("site", "bucket", "made_bucket", "machine", "lot", "score", "built")


def collapse_buckets_job(spark: SparkSession, root: str) -> DataFrame:
    """Pair features averaged back to one row per tested bucket; machine dummies become shares."""
    t = PlantTables(spark, root)
    pairs = fe.derived_features(fe.with_exposure(fe.traced_pairs(t), t)).where(F.col("storage_minutes") >= 0)
    pairs = pairs.withColumns({m.lower(): F.col("machine").eqNullSafe(m).cast("int") for m in PAPER_MACHINES})
    cols = ["storage_minutes", "pct_unrefined", "viscosity", "humidity", "rolls_warm"] + [m.lower() for m in PAPER_MACHINES]
    return pairs.groupBy("site", "bucket").agg(
        F.count(F.lit(1)).alias("pairs"), *[F.avg(c).cast("double").alias(c) for c in cols]
    )


def feature_folder(spark: SparkSession, root: str) -> str:
    return dataset_folder(warehouse_dir(spark), root) + "/features"


def bond_feature_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The feature table, written partitioned by split and returned as read back."""
    features = fe.bond_feature_table(PlantTables(spark, root))
    return commit_and_read(features, feature_folder(spark, root) + "/bond_feature_table", ("split",))


def feature_rows(spark: SparkSession, root: str, tables: PlantTables | None = None) -> DataFrame:
    """The feature table for downstream jobs: computed and checkpointed to the shared folder."""
    return fe.bond_feature_table(tables or PlantTables(spark, root)).checkpoint()


def upsert(stored: DataFrame | None, fresh: DataFrame, keys=("site", "bucket")) -> DataFrame:
    """Merge ``fresh`` into ``stored`` by key: fresh rows win, stored rows without a fresh key stay."""
    if stored is None:
        return fresh
    kept = stored.select(*fresh.columns).join(fresh.select(*keys), list(keys), "left_anti")
    return fresh.unionByName(kept)


def upsert_feature_table_job(spark: SparkSession, root: str, tables: PlantTables | None = None) -> DataFrame:
    """Merge a fresh feature run into the stored table by (site, bucket) and commit a new version.

    The merged table is written as a new version; until its commit completes the
    previous version stays current, so an interrupted merge changes nothing and a
    rerun with the same input yields the same table.
    """
    table = feature_folder(spark, root) + "/merged_feature_table"
    fresh = fe.bond_feature_table(tables or PlantTables(spark, root))
    stored = read_current(spark, table)
    merged = upsert(stored, fresh)
    return commit_and_read(merged, table, ("split",))


def exclude_band_job(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with clearly good or clearly bad targets (outside 9..13)."""
    f = feature_rows(spark, root)
    return pr.exclude_band(f, "target", BAND_LO, BAND_HI).select("site", "bucket", "target", "label")


def ordered_split(features: DataFrame, test_share: float = 0.1) -> DataFrame:
    """Development rows by (bucket, site) with ``position`` and ``set_name`` (last ceil(share*n) are test)."""
    dev = fe.development_rows(features)
    return pr.ordered_positions(dev, ["bucket", "site"], test_share)


def ordered_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Unshuffled train/test split of development rows: the most recent tenth is test."""
    return ordered_split(feature_rows(spark, root)).select("site", "bucket", "position", "set_name")


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    return ordered_split(feature_rows(spark, root)).where(F.col("set_name") == "train")


def find_cases_job(spark: SparkSession, root: str) -> DataFrame:
    """Training rows matching the analysts' case conditions."""
    return find_cases(training_rows(spark, root))


def find_cases(train: DataFrame) -> DataFrame:
    """Rows with viscosity > 0.22, minutes since cleaning < 360, target spread < 2 and
    storage above 11565 minutes (all strict; a null drops the row)."""
    cond = (
        (F.col("viscosity") > 0.22) & (F.col("minutes_since_clean") < 360) & (F.col("target_stddev") < 2)
        & (F.col("storage_minutes") > 11565) & (F.col("storage_minutes") > 345)
    )
    return train.where(cond).select("site", "bucket", "target", "target_stddev", "viscosity",
                                    "minutes_since_clean", "storage_minutes")


def row_at_job(spark: SparkSession, root: str, n: int = 655) -> DataFrame:
    """The training row at 0-based position ``n`` (none when there are n or fewer)."""
    return row_at(training_rows(spark, root), n)


def row_at(train: DataFrame, n: int = 655) -> DataFrame:
    """The row at 0-based ``position`` n of ordered training rows."""
    return train.where(F.col("position") == n).select(
        "site", "bucket", "position", "target", "label", *MODEL_FEATURES
    )


FEATURE_MEASURES = ["target", "target_stddev", "storage_minutes", "pct_unrefined", "viscosity",
                    "average_emboss", "minutes_since_clean", "humidity_exposure", "label"]


def correlation_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of feature-table measures."""
    return pr.correlation_matrix(feature_rows(spark, root), FEATURE_MEASURES)


def split_sets(features: DataFrame) -> DataFrame:
    """Rows labelled 'train', 'test' (ordered split of development) or 'validation'."""
    dev = ordered_split(features).select("site", "bucket", "set_name")
    return features.join(dev, ["site", "bucket"], "left").withColumn(
        "set_name", F.coalesce(F.col("set_name"), F.lit("validation"))
    )


def split_profile_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Target distribution per set over fixed bins 0, 5, ..., 40 with cumulative percent."""
    rows = split_sets(feature_rows(spark, root))
    return pr.histogram(rows, "target", list(range(0, 45, 5)), "set_name")


def feature_target_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Per model feature and equal-width bin: rows, mean target and bad share."""
    return pr.feature_target_profile(feature_rows(spark, root), list(MODEL_FEATURES))


def split_drift_job(spark: SparkSession, root: str, feature: str = "average_emboss",
                    since: dt.datetime = dt.datetime(2022, 7, 1)) -> DataFrame:
    """One feature per split and Monday-start week, after ``since``."""
    f = feature_rows(spark, root).where(F.col("bucket") > ts_lit(since))
    return f.groupBy("split", F.date_trunc("week", "bucket").cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(feature).alias("mean_value"),
        F.min(feature).alias("min_value"),
        F.max(feature).alias("max_value"),
    )


def lot_products(t: PlantTables) -> DataFrame:
    """A lot's product: the most frequent code on its process lot records, ties to the smallest."""
    records = typed_readings(
        t.process_readings, t.tag_catalogue, "process", lines=list(PAPER_MACHINES), names=["Lot"],
        keep=["reading_id", "site", "pl_desc", "var_id", "result", "prod_code"],
    ).where(F.col("is_lot") & F.col("prod_code").isNotNull())
    records = records.withColumn("lot", strip_text("result"))
    counts = records.groupBy("site", "lot", "prod_code").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("site", "lot").orderBy(F.col("_n").desc(), F.col("prod_code"))
    return counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "site", "lot", F.col("prod_code").alias("product")
    )


def product_quality_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Bond-test outcome by product of the consumed parent rolls, per mill."""
    t = PlantTables(spark, root)
    tests = fe.bucket_features(fe.traced_pairs(t), t).where(F.col("target").isNotNull()).withColumn("label", fe.label_expr())
    return tests.join(lot_products(t), ["site", "lot"], "left").groupBy("site", "product").agg(
        F.count(F.lit(1)).alias("buckets"),
        F.avg("target").alias("mean_target"),
        F.avg(F.when(F.col("label") == 0, 1.0).otherwise(0.0)).alias("bad_share"),
    )


def lot_storage_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Per mill and machine: traced pairs, negative pairs and storage time percentiles."""
    t = PlantTables(spark, root)
    state = cv.converting_line_state(t)
    tested = fe.tested_buckets(state).select("site", "bucket", "lot")
    records = pm.lot_log(t).select("site", "machine", "lot", "made_bucket")
    pairs = fe.traced_pairs(t, state=state)
    per_machine = pr.nearest_rank_percentiles(
        pairs, ["site", "machine"], "storage_minutes", [0.5, 0.9], where=F.col("storage_minutes") >= 0
    )
    counts = pairs.groupBy("site", "machine").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("made_bucket") > F.col("bucket")).alias("negative_pairs"),
    )
    machine_rows = counts.join(per_machine, ["site", "machine"], "left").select(
        "site", "machine", "pairs", "negative_pairs", F.lit(0).cast("long").alias("unmatched_buckets"),
        F.col("p50").alias("median_storage_minutes"), F.col("p90").alias("p90_storage_minutes"),
    )
    unmatched = tested.join(records.select("site", "lot").distinct(), ["site", "lot"], "left_anti")
    per_site = tested.groupBy("site").agg(F.count_if(F.lit(False)).alias("_zero"))
    unmatched_counts = unmatched.groupBy("site").agg(F.count(F.lit(1)).alias("unmatched_buckets"))
    unmatched_rows = per_site.join(unmatched_counts, "site", "left").withColumn(
        "unmatched_buckets", F.coalesce("unmatched_buckets", "_zero")
    ).select(
        "site", F.lit(None).cast("string").alias("machine"), F.lit(0).cast("long").alias("pairs"),
        F.lit(0).cast("long").alias("negative_pairs"), "unmatched_buckets",
        F.lit(None).cast("double").alias("median_storage_minutes"),
        F.lit(None).cast("double").alias("p90_storage_minutes"),
    )
    return machine_rows.unionByName(unmatched_rows)


def stand_in_scores(features: DataFrame) -> DataFrame:
    return features.withColumn("score", -F.col("storage_minutes"))


def roc_auc_job(spark: SparkSession, root: str) -> DataFrame:
    """ROC points and area per split for the score -storage_minutes against the label."""
    from bondline.operators import evaluation as ev

    return ev.roc_points(stand_in_scores(feature_rows(spark, root)), "score", "label", ["split"])


def confusion_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Class-normalised confusion shares per split for the stand-in rule storage <= 2 days."""
    from bondline.operators import evaluation as ev

    f = feature_rows(spark, root).withColumn(
        "prediction", F.when(F.col("storage_minutes") <= 2880, 1).otherwise(0)
    )
    kept = pr.exclude_band(f, "target", BAND_LO, BAND_HI)
    return ev.confusion_cells(kept, "label", "prediction", ["split"])
