"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondline.llm.tables import stored


def downhill(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger id ``u`` to the smaller ``v``."""
    pairs = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    return pairs.groupBy("u", "v").agg(F.count("*").alias("n")).drop("n")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component_id) for each node of ``edges`` (u, v) that is not the smallest of its component.

    Alternates two steps until nothing changes: every node hooks its larger neighbours, then its smaller
    ones, to the smallest id it sees. Minima are pre-aggregated and joined back, so a node with very many
    neighbours is never gathered in one place. The number of passes grows with the logarithm of the size.
    """
    current, before = stored(downhill(edges)), None
    while True:
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before or not state[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component_id"))
        before = state
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        hooked = stored(downhill(larger))
        least = hooked.groupBy("u").agg(F.min("v").alias("least"))
        smaller = hooked.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        current = stored(downhill(smaller.unionByName(least.select("u", F.col("least").alias("v")))))
