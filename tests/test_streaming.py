import datetime as dt

from pyspark.sql import functions as F

from bondline.streaming.landing import BATCHES, files_per_batch, replay_into_landing


def test_large_ranges_land_in_files_of_bounded_size(spark, tmp_path):
    start = dt.datetime(2022, 1, 1)
    rows = spark.range(0, 60_000, numPartitions=4).select(
        F.col("id").alias("reading_id"),
        F.timestamp_add("MINUTE", F.col("id") * 8, F.lit(start).cast("timestamp_ntz")).alias("entry_on"),
        F.sha2(F.col("id").cast("string"), 256).alias("result"),
    )
    folder = str(tmp_path / "landing")
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    before = {size: spark.conf.get(size) for size in sizes}
    for size in sizes:
        spark.conf.set(size, "100k")
    try:
        replay_into_landing(rows, folder)
        replay_into_landing(rows, folder)
    finally:
        for size, value in before.items():
            spark.conf.set(size, value)
    landed = spark.read.parquet(folder)
    per_file = landed.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert per_file < 60_000 / BATCHES / 2
    assert landed.select("reading_id").distinct().count() == landed.count() == 60_000
    files = len(landed.inputFiles())
    assert BATCHES * files_per_batch(spark, folder) >= files > BATCHES
