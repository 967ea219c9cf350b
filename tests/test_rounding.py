import datetime as dt

from pyspark.sql import functions as F

from bondline.functions.timegrid import round_bucket

START = dt.datetime(2022, 1, 1)
STEP = dt.timedelta(minutes=15)


def test_rounding_names_its_time_few_times(spark):
    # A filter on the bucket reads the time anew at each mention, which is slow while it is still text.
    assert str(round_bucket("typed_time")).count("typed_time") <= 3


def test_rounding_takes_halves_to_even_buckets(spark):
    half = STEP / 2
    micro = dt.timedelta(microseconds=1)
    times = [START + half, START + half + micro, START + STEP + half, START + STEP + half - micro, dt.datetime(1969, 12, 31, 23, 52, 30)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t timestamp_ntz")
    got = [r.b for r in df.select("i", round_bucket(F.col("t")).alias("b")).orderBy("i").collect()]
    assert got == [START, START + STEP, START + 2 * STEP, START + STEP, dt.datetime(1970, 1, 1)]
