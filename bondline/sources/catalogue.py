"""The tag catalogue dimension.

The catalogue is kept by hand: the same measure has a different tag id on each
line, a name may carry stray spaces, and a key may be listed twice with two
names. The dimension has one trimmed name per ``(line, source, tag)``; keys
with two or more different names are rejected, so no reading is ever
attributed to the wrong measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondline.functions.values import strip_text

KEY = ["line", "source", "tag"]


def _with_name_counts(catalogue: DataFrame) -> DataFrame:
    named = catalogue.withColumn("name", strip_text("name"))
    w = Window.partitionBy(*KEY)
    return named.withColumn("n_names", F.size(F.collect_set("name").over(w)))


def catalogue_dimension(catalogue: DataFrame) -> DataFrame:
    """One row per unambiguous ``(line, source, tag)``: ``line, source, tag, tag_id, name``.

    ``tag_id`` is the tag read as a whole number when it is all digits, else null
    (historian tag names). It is read anew each time, so a renamed tag takes effect
    at once; Spark chooses how it is joined.
    """
    named = catalogue.withColumn("name", strip_text("name"))
    grouped = named.groupBy(*KEY).agg(
        F.count_distinct("name").alias("_names"), F.min("name").alias("name")
    ).where(F.col("_names") == 1)
    return grouped.withColumn(
        "tag_id",
        F.when(F.col("tag").rlike(r"^[0-9]+$"), F.col("tag").try_cast("long")),
    ).select("line", "source", "tag", "tag_id", "name")


def rejected_catalogue_rows(catalogue: DataFrame) -> DataFrame:
    """Every catalogue row whose key carries two or more different trimmed names."""
    return (
        _with_name_counts(catalogue)
        .where(F.col("n_names") > 1)
        .select("line", "source", "tag", "name", F.lit("ambiguous_name").alias("reason"))
    )


def tag_names(catalogue: DataFrame, source: str) -> DataFrame:
    """``(line, tag_id, name)`` for one source, ready to join on ``(pl_desc, var_id)``."""
    return (
        catalogue_dimension(catalogue)
        .where((F.col("source") == source) & F.col("tag_id").isNotNull())
        .select(F.col("line").alias("pl_desc"), F.col("tag_id").alias("var_id"), "name")
    )
