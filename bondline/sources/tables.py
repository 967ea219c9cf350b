"""Declared schemas and readers for the raw plant tables.

Every reader applies its schema explicitly, so a file with drifted types fails
at read time instead of deep inside a job, and Catalyst can prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bondline.functions.timegrid import ts_lit

PROCESS_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("result_on", T.TimestampNTZType()),
    T.StructField("entry_on", T.TimestampNTZType()),
    T.StructField("site", T.StringType()),
    T.StructField("pl_desc", T.StringType()),
    T.StructField("var_id", T.LongType()),
    T.StructField("result", T.StringType()),
    T.StructField("prod_code", T.StringType()),
])

LAB_READINGS = T.StructType([f for f in PROCESS_READINGS.fields if f.name != "prod_code"])

SIDE_READINGS = T.StructType([
    T.StructField("result_on", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("pl_desc", T.StringType()),
    T.StructField("var_id", T.LongType()),
    T.StructField("result", T.StringType()),
])

HISTORIAN = T.StructType([
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("site", T.StringType()),
    T.StructField("tag_name", T.StringType()),
    T.StructField("value_double", T.DoubleType()),
])

DAILY_WEATHER = T.StructType([
    T.StructField("Date", T.StringType()),
    T.StructField("Max", T.StringType()),
    T.StructField("Avg", T.StringType()),
    T.StructField("Min", T.StringType()),
])

TAG_CATALOGUE = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("name", T.StringType()),
])

SCHEMAS = {
    "process_readings": PROCESS_READINGS,
    "lab_readings": LAB_READINGS,
    "side_readings": SIDE_READINGS,
    "historian": HISTORIAN,
    "daily_weather": DAILY_WEATHER,
    "tag_catalogue": TAG_CATALOGUE,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw plant table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class PlantTables:
    """The six raw tables of one data set, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


class TablesKnownAt(PlantTables):
    """The raw tables without the readings that were entered at ``cutoff`` or later.

    Tables without an entry time are whole.
    """

    def __init__(self, spark: SparkSession, root: str, cutoff: dt.datetime):
        super().__init__(spark, root)
        self.cutoff = cutoff

    def __getattr__(self, name: str) -> DataFrame:
        table = super().__getattr__(name)
        return table.where(F.col("entry_on") < ts_lit(self.cutoff)) if "entry_on" in table.columns else table
