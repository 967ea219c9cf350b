"""Exact k-nearest-neighbour tables by a partition tree.

Rows with equal features are one point, so that no crowd of equal rows is compared with itself. Points are
dealt to tasks by the leaves of a tree fitted on a bounded sample; the sample decides how evenly, not what is
found. Each point is searched for in its own leaf first, then in those leaves that can hold nearer ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondline.operators.partition_tree import PartitionTree, search
from bondline.session import checkpoint_dir

#: Points in a leaf, sampled points for each leaf, and how often a tree is halved at most.
TASK_POINTS, SAMPLED, MOST_HALVINGS = 1 << 14, 32, 12


def fit_trees(points: DataFrame, axes: list[str]) -> dict[int, PartitionTree]:
    """A tree for each ``group`` of points, with about ``TASK_POINTS`` in a leaf."""
    counts = {r["group"]: r["count"] for r in points.groupBy("group").count().collect()}
    depths = {g: int(np.clip(np.ceil(np.log2(n / TASK_POINTS)), 0, MOST_HALVINGS)) for g, n in counts.items()}
    shares = {g: min(1.0, SAMPLED * 2**depth / counts[g]) for g, depth in depths.items() if depth}
    if not shares:
        return {g: PartitionTree(np.empty((0, len(axes))), 0) for g in counts}
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("group")]
    draw = F.pmod(F.xxhash64("point", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    sample = points.where(draw < share).select("group", *axes).toPandas()
    return {g: PartitionTree(sample.loc[sample["group"] == g, axes].to_numpy(float), depth) for g, depth in depths.items()}


def nearest_points(points: DataFrame, axes: list[str], wanted: int) -> DataFrame:
    """(point, other, distance) for ``points`` (group, point, size, axes), a point itself included.

    For each point, at least the nearest others of its group that together have ``wanted`` rows, and all that
    are equally far.
    """
    trees = fit_trees(points, axes)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leaf = np.zeros(len(batch), np.int64)
            for group, rows in batch.groupby("group").indices.items():
                leaf[rows] = trees[group].leaves(batch[axes].to_numpy(float)[rows])
            yield batch.assign(leaf=leaf)

    features = ", ".join(f"{a} double" for a in axes)
    placed = points.select("group", "point", "size", *axes).mapInPandas(place, f"group long, point long, size long, {features}, leaf long").checkpoint()
    edges = [f(a).alias(f"{name}{a}") for name, f in (("low", F.min), ("high", F.max)) for a in axes]
    boxes = placed.groupBy("group", "leaf").agg(*edges).toPandas()  # at most 2 ** MOST_HALVINGS rows a group
    for group, held in boxes.groupby("group"):
        trees[group].set_boxes(held["leaf"].to_numpy(), *(held[[f"{name}{a}" for a in axes]].to_numpy(float) for name in ("low", "high")))

    def at_home(held: pd.DataFrame) -> pd.DataFrame:
        """What each point finds in its leaf; then, without ``other``, which leaves it has to visit and how far."""
        where, ids = held[axes].to_numpy(float), held["point"].to_numpy()
        (one, other, distance), radius = search(where, np.full(len(held), np.inf), where, held["size"].to_numpy(), wanted)
        group, here = held["group"].iloc[0], held["leaf"].iloc[0]
        found = pd.DataFrame({"group": group, "point": ids[one], "other": pd.array(ids[other], "Int64"), "distance": distance, "leaf": here})
        row, leaf = trees[group].reached(where, radius)
        away = leaf != here
        visits = held.iloc[row[away]].assign(leaf=leaf[away], distance=radius[row[away]])
        return pd.concat([found, visits]).reindex(columns=["group", "point", "other", "distance", "leaf", *axes])

    home = placed.groupBy("group", "leaf").applyInPandas(at_home, f"group long, point long, other long, distance double, leaf long, {features}").checkpoint()

    def visit(guests: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        (one, other, distance), _ = search(guests[axes].to_numpy(float), guests["distance"].to_numpy(float), held[axes].to_numpy(float), held["size"].to_numpy(), wanted)
        return pd.DataFrame({"point": guests["point"].to_numpy()[one], "other": held["point"].to_numpy()[other], "distance": distance})

    guests = home.where("other IS NULL")
    away = guests.groupBy("group", "leaf").cogroup(placed.groupBy("group", "leaf")).applyInPandas(visit, "point long, other long, distance double")
    return home.where("other IS NOT NULL").select("point", "other", "distance").unionByName(away)


def exact_knn(
    df: DataFrame,
    id_cols: Sequence[str],
    features: Sequence[str],
    k: int,
    group: Sequence[str] = (),
    tie: Sequence[str] | None = None,
) -> DataFrame:
    """The ``k`` nearest other rows of the same ``group`` for every row, by Euclidean distance.

    Output: ``group``, ``id_cols``, ``rank`` (1 = nearest), ``n_<id>`` for each id
    column and ``distance``. Ties in distance are broken by the neighbour's ``tie`` columns
    (default ``id_cols``). Rows whose group has fewer than ``k + 1`` rows get all
    the others. Rows with a missing feature have no neighbours and are none. There are few groups, such as labels.
    """
    group, id_cols = list(group), list(id_cols)
    tie = list(tie or id_cols)
    checkpoint_dir(df.sparkSession)
    axes = [f"x{i}" for i in range(len(features))]
    place = [(F.col(f).cast("double") + 0.0).alias(a) for f, a in zip(features, axes)]
    rows = df.select(*group, *id_cols, *place).withColumn("_group", F.xxhash64(F.lit(0), *group)).dropna(subset=axes)
    rows = rows.where(F.array_position(F.array(*axes), float("nan")) == 0).withColumn("_point", F.xxhash64("_group", *axes))
    # No more than k rows of a point can be near another row, so the first k + 1 stand for all.
    first = Window.partitionBy("_point").orderBy(*tie)
    members = rows.withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= k + 1).checkpoint()
    points = members.groupBy(F.col("_group").alias("group"), F.col("_point").alias("point"), *axes).agg(F.count("*").alias("size"))
    found = nearest_points(points, axes, k + 1)
    near = members.select(F.col("_point").alias("other"), F.struct(*tie).alias("_tie"), F.struct(*id_cols).alias("_row"))
    order = Window.partitionBy("point").orderBy("distance", "_tie")
    ranked = found.join(near, "other").withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k + 1)
    lists = ranked.groupBy(F.col("point").alias("_point")).agg(F.array_sort(F.collect_list(F.struct("_place", "distance", "_row"))).alias("_near"))
    others = F.slice(F.filter("_near", lambda n: n["_row"] != F.struct(*id_cols)), 1, k)
    listed = rows.join(lists, "_point").select(*group, *id_cols, F.posexplode(others).alias("_i", "_n"))
    return listed.select(*group, *id_cols, (F.col("_i") + 1).alias("rank"), *(F.col(f"_n._row.{c}").alias(f"n_{c}") for c in id_cols), "_n.distance")
