"""Class rebalancing and label permutation with repeatable, partition-independent draws.

Random choices come from seeded hashes of row keys (``functions.draws``), and
every "pick the m first in random order" step uses an exact two-level rank, so
the same seed gives the same rows on any cluster layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondline.functions.draws import hash_draw, row_key, uniform
from bondline.operators.neighbours import exact_knn
from bondline.operators.ranking import chunked_rank, hash_chunk


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per class (a handful of numbers)."""
    return {int(r[label]): int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def _minority_majority(counts: dict[int, int]) -> tuple[int, int]:
    """(smaller, larger) class; on equal counts label 0 is taken as the smaller."""
    ordered = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
    return ordered[0][0], ordered[-1][0]


def hash_order_rank(df: DataFrame, keys: Sequence[str], seed, by: Sequence[str] = (), name: str = "_hrank") -> DataFrame:
    """Adds a 0-based rank of each row in a seeded random order within ``by``."""
    with_hash = df.withColumn("_h", hash_draw(seed, row_key(*keys)))
    return chunked_rank(with_hash, ["_h", *keys], hash_chunk(F.col("_h")), by, name).drop("_h")


def undersample(df: DataFrame, keys: Sequence[str], seed, label: str = "label", strategy: str = "majority") -> DataFrame:
    """Keeps every row of the smaller class and a uniform random subset of the larger
    class of the same size (without replacement).

    ``strategy`` names the classes to cut: ``majority``, ``not minority`` and ``all`` cut the larger
    of two; ``not majority`` cuts only the smaller, which has its size already, so all rows stay.
    """
    if strategy not in ("majority", "not minority", "not majority", "all"):
        raise ValueError(f"unknown strategy: {strategy}")
    counts = class_counts(df, label)
    if len(counts) < 2 or strategy == "not majority":
        return df
    small, large = _minority_majority(counts)
    m = counts[small]
    ranked = hash_order_rank(df.where(F.col(label) == large), keys, seed)
    kept = ranked.where(F.col("_hrank") < m).drop("_hrank", "_hrank_total")
    return df.where(F.col(label) != large).unionByName(kept)


def oversample(df: DataFrame, keys: Sequence[str], seed, label: str = "label", strategy: str = "not majority") -> DataFrame:
    """Every row once with ``draw = 0``, plus draws with replacement from the smaller
    class (``draw = 1, 2, ...``) until both classes have the larger count.

    ``strategy`` names the classes to fill: ``minority``, ``not majority`` and ``all`` fill the smaller
    of two; ``not minority`` fills only the larger, which has its size already, so nothing is drawn.
    """
    if strategy not in ("minority", "not minority", "not majority", "all"):
        raise ValueError(f"unknown strategy: {strategy}")
    base = df.withColumn("draw", F.lit(0).cast("long"))
    counts = class_counts(df, label)
    if len(counts) < 2 or strategy == "not minority":
        return base
    small, large = _minority_majority(counts)
    extra = counts[large] - counts[small]
    if extra == 0:
        return base
    spark = df.sparkSession
    ranked = hash_order_rank(df.where(F.col(label) == small), keys, "position", (), "_pos").drop("_pos_total")
    draws = spark.range(1, extra + 1).select(
        F.col("id").alias("draw"),
        F.pmod(hash_draw(seed, "draw", F.col("id")), F.lit(counts[small])).alias("_pos"),
    )
    drawn = draws.join(ranked, "_pos", "inner").drop("_pos")
    return base.unionByName(drawn.select(*base.columns))


def shuffle_labels(df: DataFrame, keys: Sequence[str], seed, label: str = "label", out: str = "shuffled_label") -> DataFrame:
    """Permutes labels uniformly at random, keeping class counts: the row at position i
    of a fixed order gets the label of the row at position i of a seeded random order."""
    by_key = hash_order_rank(df, keys, "position", (), "_kpos")
    by_hash = hash_order_rank(df.select(*keys, F.col(label).alias(out)), keys, seed, (), "_kpos").drop(*keys, "_kpos_total")
    return by_key.join(by_hash, "_kpos", "inner").drop("_kpos", "_kpos_total")


def smote(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    seed,
    label: str = "label",
    k: int = 5,
    tie: Sequence[str] | None = None,
) -> DataFrame:
    """Adds synthetic rows of the smaller class on segments to same-class neighbours.

    For each of ``larger - smaller`` draws: a base row of the smaller class, one of
    its ``min(k, m - 1)`` nearest same-class rows ``y`` (unscaled Euclidean, ties
    by ``tie``, default ``keys``) and ``u`` in [0, 1) give ``x + u * (y - x)``. Output: all rows
    with ``synthetic = false`` plus the synthetic rows (keyed by their base row).
    """
    keys, features = list(keys), list(features)
    base = df.select(*keys, label, *features).withColumn("synthetic", F.lit(False))
    counts = class_counts(df, label)
    if len(counts) < 2:
        return base
    small, large = _minority_majority(counts)
    m = counts[small]
    extra = counts[large] - m
    kk = min(k, m - 1)
    if extra == 0 or kk < 1:
        return base
    minority = df.where(F.col(label) == small).select(*keys, *features)
    ranked = hash_order_rank(minority, keys, "position", (), "_pos").drop("_pos_total")
    nn = exact_knn(minority, keys, features, kk, tie=tie or keys)
    spark = df.sparkSession
    draws = spark.range(extra).select(
        F.col("id").alias("_draw"),
        F.pmod(hash_draw(seed, "base", F.col("id")), F.lit(m)).alias("_pos"),
        (F.pmod(hash_draw(seed, "nn", F.col("id")), F.lit(kk)) + 1).alias("rank"),
        uniform(seed, "gap", F.col("id")).alias("_u"),
    )
    with_base = draws.join(ranked, "_pos", "inner")
    with_nn = with_base.join(nn, [*keys, "rank"], "inner")
    neighbour = minority.select(*[F.col(c).alias(f"n_{c}") for c in keys], *[F.col(f).alias(f"y_{f}") for f in features])
    joined = with_nn.join(neighbour, [f"n_{c}" for c in keys], "inner")
    synth = joined.select(
        *keys, F.lit(small).cast(df.schema[label].dataType).alias(label),
        *[(F.col(f) + F.col("_u") * (F.col(f"y_{f}") - F.col(f))).alias(f) for f in features],
        F.lit(True).alias("synthetic"),
    )
    return base.unionByName(synth)


def remove_tomek_links(df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str = "label",
                       tie: Sequence[str] | None = None) -> DataFrame:
    """Drops the larger-class member of every Tomek link (mutual nearest rows of
    different labels); label 1 counts as larger on equal counts."""
    keys = list(keys)
    counts = class_counts(df, label)
    if len(counts) < 2:
        return df
    c0, c1 = counts.get(0, 0), counts.get(1, 0)
    larger = 1 if c1 >= c0 else 0
    nn = exact_knn(df.select(*keys, *features), keys, features, 1, tie=tie or keys).select(*keys, *[f"n_{c}" for c in keys])
    labels = df.select(*keys, label)
    a = nn.join(labels, keys, "inner")
    back = nn.select(*[F.col(c).alias(f"n_{c}") for c in keys], *[F.col(f"n_{c}").alias(f"b_{c}") for c in keys])
    mutual = a.join(back, [f"n_{c}" for c in keys], "inner")
    for c in keys:
        mutual = mutual.where(F.col(c).eqNullSafe(F.col(f"b_{c}")))
    n_labels = labels.select(*[F.col(c).alias(f"n_{c}") for c in keys], F.col(label).alias("_nlabel"))
    links = mutual.join(n_labels, [f"n_{c}" for c in keys], "inner").where(F.col(label) != F.col("_nlabel"))
    drop = links.where(F.col(label) == larger).select(*keys)
    return df.join(drop, keys, "left_anti")
