"""A prefix trie of conversations: which openings they share, and what keeping shared turns once would save.

A node is a distinct sequence of first turns. Its code is the XOR of its turns' hashes, each salted with
the turn's place; so the code without the last turn is the parent's, and a conversation of any length is
coded in pieces.

Totals over subtrees come from parallel tree contraction. Each round rakes (all leaves are added to their
parents and leave) and compresses (nodes with one child, picked so that no two are neighbours, are added to
their parents and leave). After a number of rounds that grows with the logarithm of the tree's size nothing is
left. The nodes that compressing took out are then put back, last ones first: each has the total that it
had gathered and its child's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from bondline.llm.tables import stored
from bondline.operators.ranking import chunked_rank

#: Turns of a conversation that one window holds, and ids that one row of a node's list holds, at most.
CHUNK = 4096
CODE = ["code_a", "code_b"]


def numbered_turns(turns: DataFrame, *ties: str) -> DataFrame:
    """``turns`` with the ``place`` of each in its conversation: by ``turn``, null first, then by ``ties``."""
    chunk = F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(-(1 << 62)))
    return chunked_rank(turns, ["turn", *ties], chunk, ["conv_id"], "place").drop("place_total")


def coded_prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, chars, code, code of the turn alone) for each first ``depth`` turns of a conversation."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.select("conv_id", "turn", F.length(text).alias("chars"), F.xxhash64(role, text).alias("said_a"), F.xxhash64(F.lit(1), role, text).alias("said_b"))
    own = {f"own_{x}": F.xxhash64(f"said_{x}", "place") for x in "ab"}
    placed = numbered_turns(said, "said_a", "said_b").withColumns(own).withColumn("piece", F.expr(f"place div {CHUNK}"))
    upto = W.partitionBy("conv_id", "piece").orderBy("place")
    within = placed.withColumns({f"code_{x}": F.bit_xor(f"own_{x}").over(upto) for x in "ab"})
    pieces = placed.groupBy("conv_id", "piece").agg(*(F.bit_xor(f"own_{x}").alias(f"own_{x}") for x in "ab"))
    earlier = W.partitionBy("conv_id").orderBy("piece").rowsBetween(W.unboundedPreceding, -1)
    carried = pieces.select("conv_id", "piece", *(F.bit_xor(f"own_{x}").over(earlier).alias(f"from_{x}") for x in "ab")).where("piece > 0")
    codes = [F.col(f"code_{x}").bitwiseXOR(F.coalesce(f"from_{x}", F.lit(0))).alias(f"code_{x}") for x in "ab"]
    return within.join(carried, ["conv_id", "piece"], "left").select("conv_id", (F.col("place") + 1).alias("depth"), "chars", *codes, "own_a", "own_b")


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """(node, values): the sum of each of ``values`` over all nodes below each node and itself.

    ``tree`` has a row for each node, with the ``parent`` that it hangs from, null for a root.
    """
    live, raked, compressed = tree.select("node", "parent", *values), [], []
    plus = {v: F.col(v) + F.coalesce(f"more_{v}", F.lit(0)) for v in values}

    def sums(rows: DataFrame, by: str) -> DataFrame:
        return rows.groupBy(F.col(by).alias("node")).agg(*(F.sum(v).alias(f"more_{v}") for v in values))

    while True:
        children = live.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
        marked = stored(live.join(children, "node", "left"))
        leaves = marked.where("children IS NULL")
        raked.append(leaves.select("node", *values))
        inner = stored(marked.where("children IS NOT NULL").join(sums(leaves, "parent"), "node", "left").withColumns(plus).select("node", "parent", *values))
        if inner.isEmpty():
            break
        only = inner.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"), F.min("node").alias("child")).where("children = 1")
        picked, kept = (F.pmod(F.xxhash64(c, F.lit(len(raked))), F.lit(2)) for c in ("node", "parent"))
        chains = stored(inner.join(only, "node").where((picked == 1) & (kept == 0)).drop("children"))
        compressed.append(chains.select("node", "child", *values))
        changes = sums(chains, "parent").unionByName(
            chains.select(F.col("child").alias("node"), F.col("parent").alias("up")), allowMissingColumns=True
        ).unionByName(chains.select("node", F.lit(True).alias("gone")), allowMissingColumns=True)
        changes = changes.groupBy("node").agg(*(F.sum(f"more_{v}").alias(f"more_{v}") for v in values), F.max("up").alias("up"), F.max("gone").alias("gone"))
        changed = inner.join(changes, "node", "left").where("gone IS NULL").withColumns(plus)
        live = changed.select("node", F.coalesce("up", "parent").alias("parent"), *values)

    known = raked.pop()
    while raked:
        below = known.select(F.col("node").alias("child"), *(F.col(v).alias(f"more_{v}") for v in values))
        again = stored(compressed.pop().join(below, "child").withColumns(plus).select("node", *values))
        known = reduce(DataFrame.unionByName, [known, again, raked.pop()])
    return known


def list_digests(rows: DataFrame, keys: list[str], item: str) -> DataFrame:
    """(keys, digest): SHA-256 of each group's integers ``item``, ascending and comma-joined.

    The items are first joined in bounded runs. A group's runs are then read in order as a stream.
    """
    run = F.floor(F.col(item) / CHUNK).alias("run")
    runs = rows.groupBy(*keys, run).agg(F.array_join(F.sort_array(F.collect_list(item)), ",").alias("items"))
    schema = runs.select(*keys).withColumn("digest", F.lit("")).schema

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for *key, items in batch.itertuples(index=False):
                if key == current:
                    state.update(b",")
                else:
                    done += [(*current, state.hexdigest())] if current else []
                    current, state = key, hashlib.sha256()
                state.update(items.encode())
            yield pd.DataFrame(done, columns=schema.names)
        if current:
            yield pd.DataFrame([(*current, state.hexdigest())], columns=schema.names)

    return runs.repartition(*keys).sortWithinPartitions(*keys, "run").select(*keys, "items").mapInPandas(digest, schema)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation that starts so and ``parent_conv_id`` its parent's, null for the
    root, which has no turns. ``n_convs`` conversations start so; those that also end there are listed in
    ``ends_sha256``. ``n_leaves`` of the nodes below, itself included, have no children. ``saved_tokens`` is how
    many characters would be saved there and below if shared turns were kept once.

    ``conversations`` (conv_id) may name more that have no turns. Turns go by ``turn``, null first; those that
    share one are ordered by what they say, and repeated rows are repeated turns. A null role or text is empty.
    Rows without a conversation are left out, other columns ignored; without any conversation there is no row.
    """
    turns = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text")
    everyone = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    start = everyone.groupBy("conv_id").agg(*(F.lit(0).cast("long").alias(c) for c in ("depth", "chars", *CODE, "own_a", "own_b")))
    prefixes = stored(coded_prefixes(turns).unionByName(start))

    parent = [F.col(f"code_{x}").bitwiseXOR(F.any_value(f"own_{x}")).alias(f"parent_{x}") for x in "ab"]
    nodes = prefixes.groupBy(*CODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("depth").alias("depth"), F.max("chars").alias("chars"), *parent)
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("code_a").alias("parent_a"), F.col("code_b").alias("parent_b"), (F.col("depth") + 1).alias("depth"))
    linked = nodes.join(above, ["parent_a", "parent_b", "depth"], "left")
    children = linked.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = stored(linked.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    saved = (F.col("n_convs") - 1) * F.col("chars")
    totals = subtree_totals(tree.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), saved.alias("saved_tokens")), ["n_leaves", "saved_tokens"])

    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", *CODE)).alias("last")).select("conv_id", *(f"last.{c}" for c in CODE))
    ends = list_digests(last, CODE, "conv_id")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return (
        tree.join(totals, "node").join(ends, CODE, "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("digest", nothing).alias("ends_sha256"))
    )
