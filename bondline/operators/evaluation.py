"""Evaluation of scored tables: accuracy, ROC points and area, confusion shares.

The evaluators take any table with a label and a score or prediction column,
grouped by arbitrary keys, and reduce it with aggregations. Running sums over the
per-score summary (one row per distinct score and key) are taken per range of
scores, and the ranges' totals are added to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    return scored.groupBy(*by).agg(
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("rows"),
    )


def _score_counts(scored: DataFrame, score: str, label: str, by: Sequence[str]) -> DataFrame:
    return scored.where(F.col(score).isNotNull()).groupBy(*by, F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )


def _with_running(counts: DataFrame, by: Sequence[str], ranges: int = 512) -> DataFrame:
    """``counts`` with ``_tp`` and ``_fp``: positives and negatives of the group scoring at least the threshold.

    Each window holds one range of scores; the ranges hold about equally many distinct scores.
    """
    sums = {"_tp": "_pos", "_fp": "_neg"}
    keyed = counts.withColumn("_group", F.struct(F.lit(0).alias("_all"), *by))  # nulls in ``by`` are a group too
    edges = keyed.groupBy("_group").agg(
        F.percentile_approx("threshold", [i / ranges for i in range(1, ranges)], 10_000).alias("_edges")
    )
    placed = keyed.join(edges, "_group").withColumn("_range", F.size(F.filter("_edges", lambda e: e < F.col("threshold")))).drop("_edges")
    above = Window.partitionBy("_group").orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_group", "_range").agg(*(F.sum(c).alias(f"_all{c}") for c in sums.values()))
    offsets = totals.select("_group", "_range", *(F.coalesce(F.sum(f"_all{c}").over(above), F.lit(0)).alias(f"_above{c}") for c in sums.values()))
    inside = Window.partitionBy("_group", "_range").orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, 0)
    running = placed.withColumns({name: F.sum(c).over(inside) for name, c in sums.items()}).join(offsets, ["_group", "_range"])
    return running.select(*counts.columns, *((F.col(name) + F.col(f"_above{c}")).alias(name) for name, c in sums.items()))


def roc_area(scored: DataFrame, score: str, label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """ROC area per group: the chance a positive outscores a negative, ties counted half.

    Null when a group lacks a class.
    """
    return _area(_with_running(_score_counts(scored, score, label, by), by), by)


def _area(run: DataFrame, by: Sequence[str]) -> DataFrame:
    totals = run.groupBy(*by).agg(
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"),
        F.sum(F.col("_pos") * (-F.col("_fp") + 0.5 * F.col("_neg"))).alias("_u_minus"),
    )
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                 (F.col("_u_minus") + F.col("_p") * F.col("_n")) / (F.col("_p") * F.col("_n")))
    return totals.select(*by, auc.cast("double").alias("auc"))


def roc_points(scored: DataFrame, score: str, label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """One row per group and distinct score, plus a start row with a null threshold:
    ``threshold, fpr, tpr`` (shares of negatives and positives scoring at least the
    threshold) and the group's ``auc``."""
    by = list(by)
    counts = _score_counts(scored, score, label, by)
    run = _with_running(counts, by)
    totals = counts.groupBy(*by).agg(F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    start = totals.select(*by, F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("long").alias("_tp"),
                          F.lit(0).cast("long").alias("_fp"))
    points = run.select(*by, "threshold", "_tp", "_fp").unionByName(start).join(totals, by, "inner")
    both = (F.col("_p") > 0) & (F.col("_n") > 0)
    points = points.select(
        *by, "threshold",
        F.when(both, F.col("_fp") / F.col("_n")).alias("fpr"),
        F.when(both, F.col("_tp") / F.col("_p")).alias("tpr"),
    )
    return points.join(_area(run, by), by, "left")


def confusion_cells(scored: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """All four (label, prediction) cells per group, zero cells included.

    ``share`` = count / rows of that label in the group, rounded half to even to
    2 decimals (null when the label has no rows); ``accuracy`` is unrounded.
    """
    by = list(by)
    counts = scored.groupBy(*by, F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).alias("count")
    )
    groups = scored.groupBy(*by).agg(
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
        F.count_if(F.col(label) == 0).alias("_l0"), F.count_if(F.col(label) == 1).alias("_l1"),
    )
    cells = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction")) for a in (0, 1) for b in (0, 1)])
    grid = groups.select(*by, "accuracy", "_l0", "_l1", F.explode(cells).alias("_c")).select(
        *by, "accuracy", "_l0", "_l1", "_c.label", "_c.prediction"
    )
    out = grid.join(counts, [*by, "label", "prediction"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    denom = F.when(F.col("label") == 0, F.col("_l0")).otherwise(F.col("_l1"))
    share = F.when(denom > 0, F.bround(F.col("count") / denom, 2))
    return out.select(*by, "label", "prediction", "count", share.alias("share"), "accuracy")


def confusion_rates(scored: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """tn_rate, fp_rate, fn_rate, tp_rate per group (shares of each true class, 2 decimals)."""
    cells = confusion_cells(scored, label, prediction, by)

    def pick(a: int, b: int):
        return F.max(F.when((F.col("label") == a) & (F.col("prediction") == b), F.col("share")))

    return cells.groupBy(*by).agg(
        pick(0, 0).alias("tn_rate"), pick(0, 1).alias("fp_rate"),
        pick(1, 0).alias("fn_rate"), pick(1, 1).alias("tp_rate"),
    )
