"""Streaming jobs over reading files that arrive in entry order.

Each job lands the stored table as ordered files (``landing``), runs a file
stream over a few batches of them until all available files are processed, and
keeps its result in batch delta tables (``streaming.store``) written from
``foreachBatch``. The checkpoint records which files were processed; a
restarted job resumes after the last committed batch and any replayed batch
rewrites the same delta, so results are exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bondline.functions.timegrid import floor_bucket, in_window, minutes_between
from bondline.functions.values import strip_text, to_number
from bondline.plans.converting import NEW_PROTOCOL, OLD_PROTOCOL
from bondline.session import warehouse_dir
from bondline.settings import CONVERTING_LINE, DEFAULT_WINDOW, NO_LOT_SENTINEL, PAPER_MACHINES, QUALITY_LIMIT
from bondline.sources.catalogue import tag_names
from bondline.sources.store import dataset_folder
from bondline.sources.tables import LAB_READINGS, PROCESS_READINGS, PlantTables
from bondline.streaming.landing import files_per_batch, replay_into_landing
from bondline.streaming.store import DeltaTable


def stream_folder(spark: SparkSession, root: str, name: str) -> str:
    return dataset_folder(warehouse_dir(spark), root) + f"/streams/{name}"


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _file_stream(spark: SparkSession, folder: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch(spark, folder)).parquet(folder)


READING_DELTA = T.StructType([
    T.StructField("reading_id", T.LongType()), T.StructField("site", T.StringType()),
    T.StructField("pl_desc", T.StringType()), T.StructField("var_id", T.LongType()),
    T.StructField("result_on", T.TimestampNTZType()), T.StructField("entry_on", T.TimestampNTZType()),
    T.StructField("result", T.StringType()),
])


def _new_readings(batch: DataFrame, seen: DeltaTable, batch_id: int) -> DataFrame:
    """Distinct readings of the batch that no earlier batch delivered."""
    rows = batch.select(*READING_DELTA.fieldNames()).distinct()
    earlier = seen.read(before=batch_id).select("reading_id")
    return rows.join(earlier, "reading_id", "left_anti")


AGG_DELTA = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("pl_desc", T.StringType()),
    T.StructField("var_id", T.LongType()), T.StructField("bucket", T.TimestampNTZType()),
    T.StructField("n", T.LongType()), T.StructField("total", T.DoubleType()),
])


def stream_bucket_averages_job(spark: SparkSession, root: str) -> DataFrame:
    """15-minute averages of numeric non-lot process readings, kept up to date as readings stream in."""
    t = PlantTables(spark, root)
    folder = stream_folder(spark, root, "bucket_averages")
    replay_into_landing(t.process_readings, folder + "/landing")
    seen = DeltaTable(spark, folder + "/readings", READING_DELTA)
    sums = DeltaTable(spark, folder + "/sums", AGG_DELTA)
    lot_tags = tag_names(t.tag_catalogue, "process").where(F.col("name") == "Lot").select("pl_desc", "var_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _new_readings(batch, seen, batch_id).persist()
        seen.write(batch_id, new)
        numeric = new.join(lot_tags, ["pl_desc", "var_id"], "left_anti").withColumn("value", to_number("result"))
        partial = numeric.where(F.col("value").isNotNull()).groupBy(
            "site", "pl_desc", "var_id", floor_bucket("result_on").alias("bucket")
        ).agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
        sums.write(batch_id, partial)
        new.unpersist()

    _run(_file_stream(spark, folder + "/landing", PROCESS_READINGS), handle, folder + "/checkpoint")
    return sums.read().groupBy("site", "pl_desc", "var_id", "bucket").agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("avg_value")
    )


ALERT_DELTA = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("bucket", T.TimestampNTZType()),
    T.StructField("target", T.DoubleType()), T.StructField("first_alert_entry_on", T.TimestampNTZType()),
    T.StructField("alert", T.BooleanType()),
])


def _prefix_targets(readings: DataFrame) -> DataFrame:
    """For every entry time of a bucket's readings, the unified target over readings entered so far."""
    named = {**OLD_PROTOCOL, **NEW_PROTOCOL}
    w = Window.partitionBy("site", "bucket").orderBy("entry_on").rangeBetween(Window.unboundedPreceding, 0)
    running = readings.select(
        "site", "bucket", "entry_on",
        *[F.avg(F.when(F.col("name") == n, F.col("value"))).over(w).alias(c) for c, n in named.items()],
    )
    old_ok = F.lit(True)
    for c in OLD_PROTOCOL:
        old_ok = old_ok & F.col(c).isNotNull()
    new_ok = F.lit(True)
    for c in NEW_PROTOCOL:
        new_ok = new_ok & F.col(c).isNotNull()
    target = F.when(old_ok, F.col("bond_test_average")).when(new_ok, F.least(*[F.col(c) for c in NEW_PROTOCOL]))
    return running.select("site", "bucket", "entry_on", target.alias("target"))


def stream_test_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for converting-line bond tests at or below the limit, updated or retracted as lab readings arrive."""
    t = PlantTables(spark, root)
    folder = stream_folder(spark, root, "test_alerts")
    replay_into_landing(t.lab_readings, folder + "/landing")
    seen = DeltaTable(spark, folder + "/readings", READING_DELTA)
    alerts = DeltaTable(spark, folder + "/alerts", ALERT_DELTA)
    names = list({**OLD_PROTOCOL, **NEW_PROTOCOL}.values())
    bond_tags = (tag_names(t.tag_catalogue, "lab").where(
        (F.col("pl_desc") == CONVERTING_LINE) & F.col("name").isin(names)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        relevant = batch.where((F.col("pl_desc") == CONVERTING_LINE) & in_window("result_on", DEFAULT_WINDOW))
        new = _new_readings(relevant.join(bond_tags.select("pl_desc", "var_id"), ["pl_desc", "var_id"], "left_semi"),
                            seen, batch_id).persist()
        seen.write(batch_id, new)
        touched = new.select("site", floor_bucket("result_on").alias("bucket")).distinct()
        history = seen.read().unionByName(new).distinct().withColumn("bucket", floor_bucket("result_on"))
        history = history.join(touched, ["site", "bucket"], "left_semi").join(bond_tags, ["pl_desc", "var_id"], "inner")
        history = history.withColumn("value", to_number("result"))
        prefix = _prefix_targets(history)
        per_bucket = prefix.groupBy("site", "bucket").agg(
            F.max_by("target", "entry_on").alias("target"),
            F.min(F.when(F.col("target") <= QUALITY_LIMIT, F.col("entry_on"))).alias("first_alert_entry_on"),
        )
        alerts.write(batch_id, per_bucket.withColumn("alert", F.coalesce(F.col("target") <= QUALITY_LIMIT, F.lit(False))))
        new.unpersist()

    _run(_file_stream(spark, folder + "/landing", LAB_READINGS), handle, folder + "/checkpoint")
    latest = alerts.read(with_batch=True)
    w = Window.partitionBy("site", "bucket").orderBy(F.col("batch_id").desc())
    current = latest.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return current.where("alert").select("site", "bucket", "target", "first_alert_entry_on")


LOT_RECORD = T.StructType([
    T.StructField("side", T.StringType()), T.StructField("reading_id", T.LongType()),
    T.StructField("site", T.StringType()), T.StructField("line", T.StringType()),
    T.StructField("lot", T.StringType()), T.StructField("result_on", T.TimestampNTZType()),
])

PAIR_DELTA = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("lot", T.StringType()),
    T.StructField("used_reading_id", T.LongType()), T.StructField("made_reading_id", T.LongType()),
    T.StructField("machine", T.StringType()), T.StructField("used_on", T.TimestampNTZType()),
    T.StructField("made_on", T.TimestampNTZType()), T.StructField("storage_minutes", T.DoubleType()),
])


def _pairs(used: DataFrame, made: DataFrame) -> DataFrame:
    u = used.select("site", "lot", F.col("reading_id").alias("used_reading_id"), F.col("result_on").alias("used_on"))
    m = made.select("site", "lot", F.col("reading_id").alias("made_reading_id"), F.col("line").alias("machine"),
                    F.col("result_on").alias("made_on"))
    return u.join(m, ["site", "lot"], "inner").withColumn("storage_minutes", minutes_between("made_on", "used_on"))


def stream_lot_genealogy_job(spark: SparkSession, root: str) -> DataFrame:
    """Continuous matching of converting-line lot records to paper-machine lot records, however late either arrives."""
    t = PlantTables(spark, root)
    folder = stream_folder(spark, root, "lot_genealogy")
    replay_into_landing(t.process_readings, folder + "/landing_process")
    replay_into_landing(t.lab_readings, folder + "/landing_lab")
    records = DeltaTable(spark, folder + "/records", LOT_RECORD)
    pairs = DeltaTable(spark, folder + "/pairs", PAIR_DELTA)
    made_tags = (tag_names(t.tag_catalogue, "process").where(
        F.col("pl_desc").isin(list(PAPER_MACHINES)) & (F.col("name") == "Lot")).select("pl_desc", "var_id"))
    used_tags = (tag_names(t.tag_catalogue, "lab").where(
        (F.col("pl_desc") == CONVERTING_LINE) & (F.col("name") == "Lot")).select("pl_desc", "var_id"))
    process = _file_stream(spark, folder + "/landing_process", PROCESS_READINGS).withColumn("side", F.lit("made"))
    lab = _file_stream(spark, folder + "/landing_lab", LAB_READINGS).withColumn("side", F.lit("used"))
    cols = ["side", "reading_id", "site", "pl_desc", "var_id", "result_on", "result"]
    stream = process.select(*cols).unionByName(lab.select(*cols))

    def handle(batch: DataFrame, batch_id: int) -> None:
        made = batch.where(F.col("side") == "made").join(made_tags, ["pl_desc", "var_id"], "left_semi")
        used = batch.where(F.col("side") == "used").join(used_tags, ["pl_desc", "var_id"], "left_semi")
        lot = strip_text("result")
        recs = made.unionByName(used).select(
            "side", "reading_id", "site", F.col("pl_desc").alias("line"),
            F.when(lot != NO_LOT_SENTINEL, lot).alias("lot"), "result_on",
        ).where(F.col("lot").isNotNull()).distinct()
        earlier = records.read(before=batch_id)
        new = recs.join(earlier.select("side", "reading_id"), ["side", "reading_id"], "left_anti").persist()
        records.write(batch_id, new)
        new_used, new_made = new.where(F.col("side") == "used"), new.where(F.col("side") == "made")
        old_used, old_made = earlier.where(F.col("side") == "used"), earlier.where(F.col("side") == "made")
        delta = _pairs(new_used, old_made.unionByName(new_made)).unionByName(_pairs(old_used, new_made))
        pairs.write(batch_id, delta)
        new.unpersist()

    _run(stream, handle, folder + "/checkpoint")
    return pairs.read()
