import datetime as dt

from pyspark.sql import functions as F

from bondline.functions.timegrid import clamp_min, floor_bucket, minutes_between, round_bucket
from bondline.functions.values import parse_side_time, strip_text, to_number


def t(s):
    return dt.datetime.fromisoformat(s)


def test_floor_bucket_edges(spark):
    df = spark.createDataFrame([(t("2022-01-01 00:14:59.999999"),), (t("2022-01-01 00:15:00"),)], "ts timestamp_ntz")
    got = [r.b for r in df.select(floor_bucket("ts").alias("b")).collect()]
    assert got == [t("2022-01-01 00:00"), t("2022-01-01 00:15")]


def test_round_bucket_ties_to_even(spark):
    times = ["00:07:30", "00:07:31", "00:22:30", "00:37:30", "00:52:29.999999"]
    df = spark.createDataFrame([(t(f"2022-01-01 {x}"),) for x in times], "ts timestamp_ntz")
    got = [r.b.strftime("%H:%M") for r in df.select(round_bucket("ts").alias("b")).collect()]
    assert got == ["00:00", "00:15", "00:30", "00:30", "00:45"]


def test_to_number_accepts_only_decimals(spark):
    values = ["1", " -2.5 ", "3e2", "", "n/a", "NaN", "12,5", "Pass", "#VALUE!", "-", None, "5.", "S001P1000012"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.x for r in df.select(to_number("v").alias("x")).collect()]
    assert got == [1.0, -2.5, 300.0, None, None, None, None, None, None, None, None, 5.0, None]


def test_strip_text_makes_blank_null(spark):
    df = spark.createDataFrame([(" a ",), ("  ",), ("\tb\n",)], "v string")
    assert [r.x for r in df.select(strip_text("v").alias("x")).collect()] == ["a", None, "b"]


def test_side_time_layouts(spark):
    # Made-up spreadsheet times covering every accepted and rejected layout.
    values = ["2022-03-01 10:02:03", "2022-03-01 10:02", " 2022-03-01T10:02:03.123456 ", "2022-03-01T10:02",
              "03/01/2022 10:02", "#N/A", "TBD", "", None, "44927.5", "2022-02-30 10:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.x for r in df.select(parse_side_time("v").alias("x")).collect()]
    assert got[:3] == [t("2022-03-01 10:02:03"), t("2022-03-01 10:02"), t("2022-03-01 10:02:03.123456")]
    assert got[3:] == [None] * 8


def test_minutes_and_clamp(spark):
    df = spark.createDataFrame([(t("2022-01-01 00:10"), t("2022-01-01 00:15")), (t("2022-01-01 00:20"), t("2022-01-01 00:15")),
                                (None, t("2022-01-01 00:15"))], "a timestamp_ntz, b timestamp_ntz")
    got = [r.m for r in df.select(clamp_min(minutes_between("a", "b")).alias("m")).collect()]
    assert got == [5.0, 0.0, None]
    assert df.select(minutes_between("a", "b").alias("m")).collect()[1].m == -5.0
