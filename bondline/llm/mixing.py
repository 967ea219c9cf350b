"""Mixing sources to target weights, with DataFrame operations only.

The words of each source are packed end to end into fixed-length blocks. The output is a row of slots,
each for one block, cut into shards. Which source a slot belongs to is drawn: every source owns as many
slots as its target needs, and a pseudorandom permutation deals them out, so that a shard's counts are
multinomial draws that keep the totals. A source's slots then walk through a permutation of its blocks,
once for every time that its words are repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from bondline.llm.tables import read_table, stored

WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"
WORD_START = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
#: Words in a block, slots in an output shard, and parts into which a source is dealt to number its words.
BLOCK, SHARD, PARTS = 256, 4096, 1024
#: Steps of the index permutations: primes, of which a number under 10**12 has at most one as a factor.
STEPS = (1000003, 2000003)


def permuted(index: Column, size: Column, seed: Column) -> Column:
    """A permutation of 0 .. size - 1: steps of a prime length that does not divide ``size``, from a seeded start."""
    step = F.when(size % STEPS[0] != 0, F.lit(STEPS[0])).otherwise(F.lit(STEPS[1]))
    return F.when(size > 0, F.pmod(index * step + F.pmod(F.xxhash64(seed), size), size)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``target`` for each row of ``sizes`` (source, source_size): its share of ``share`` times all words.

    Sources in the order of their names, null last, weigh as ``WEIGHTS``, repeating. No target is over
    ``most`` times its source; what is over is shared by weight among the others.
    """
    numbered = sizes.withColumn("rank", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighted = numbered.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), F.col("rank") % len(WEIGHTS) + 1))
    full = W.orderBy(F.col("source_size") / F.col("weight"), "rank")
    everything = W.partitionBy()
    before = F.coalesce(F.sum("source_size").over(full.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)) * most
    left = F.sum("weight").over(full.rowsBetween(W.currentRow, W.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - before) / left
    return (
        weighted.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(F.col("source_size") * most, F.col("weight") * F.col("level")).cast("double"))
        .select("source", "rank", "source_size", "target")
    )


def numbered_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents with ``size``, ``rank`` of their source and ``first`` word in it; sources with targets)."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    sized = stored(docs.select("doc_id", "source", part, size, F.monotonically_increasing_id().alias("row")))
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = stored(source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))))
    earlier = W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    offsets = parts.withColumn("offset", F.coalesce(F.sum("part_size").over(earlier), F.lit(0))).withColumnRenamed("source", "name")
    offsets = offsets.join(targets, F.col("name").eqNullSafe(F.col("source"))).drop("source", "part_size")
    before = W.partitionBy("source", sized["part"]).orderBy("doc_id", "size", "row").rowsBetween(W.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    joined = placed.join(offsets.withColumnRenamed("part", "its_part"), F.col("name").eqNullSafe(F.col("source")) & (F.col("part") == F.col("its_part")))
    return joined.select("row", "doc_id", "source", "size", "rank", (F.col("offset") + F.col("before")).alias("first"), "source_size", "target"), targets


def slots(targets: DataFrame, seed: int = 0) -> DataFrame:
    """The mix: (shard, rank, pass, block, words), a row for each slot.

    ``pass`` numbers the times that the source was gone through; ``words`` is how many words of the
    block are taken, all but for the slot that completes the target.
    """
    size, wanted = F.col("source_size"), F.round("target").cast("long")
    needs = (
        targets.where("source_size > 0")
        .select("rank", "source_size", wanted.alias("wanted"), F.ceil(size / BLOCK).cast("long").alias("blocks"))
        .withColumn("passes", F.expr("wanted div source_size"))
        .withColumn("rest", F.col("wanted") - F.col("passes") * size)
        .withColumn("n_slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / BLOCK))
        .withColumn("from", F.coalesce(F.sum("n_slots").over(W.orderBy("rank").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
    )
    total = needs.agg(F.sum("n_slots")).first()[0] or 0
    drawn = targets.sparkSession.range(total).select(
        F.expr(f"id div {SHARD}").alias("shard"), permuted(F.col("id"), F.lit(total), F.lit(seed)).alias("owned")
    )
    owner = (F.col("owned") >= F.col("from")) & (F.col("owned") < F.col("from") + F.col("n_slots"))
    counts = drawn.join(F.broadcast(needs.select("rank", "from", "n_slots")), owner).groupBy("rank", "shard").agg(F.count("*").alias("count"))
    earlier = W.partitionBy("rank").orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    runs = counts.withColumn("start", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    walked = (
        runs.join(needs, "rank")
        .withColumn("slot", F.explode(F.expr("sequence(start, start + count - 1)")))
        .withColumn("pass", F.expr("slot div blocks"))
        .withColumn("step", F.expr("slot % blocks"))
    )
    whole = F.expr(f"source_size div {BLOCK}")  # a shorter last block keeps its place, so that steps count words
    block = F.when(F.col("step") < whole, permuted(F.col("step"), whole, F.struct("rank", "pass", F.lit(seed)))).otherwise(F.col("step"))
    words = F.when(F.col("pass") < F.col("passes"), F.lit(BLOCK)).otherwise(F.least(F.lit(BLOCK), F.col("rest") - F.col("step") * BLOCK))
    return walked.select("shard", "rank", "pass", block.alias("block"), words.alias("words"))


def document_takes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """What the mix takes of each document (doc_id, source, text): ``taken`` words, in ``takes``.

    ``takes`` lists (pass, from, to): the words from one position up to another, in one pass through the
    source. Null texts have no words; documents without words are never taken; a null source is a source
    of its own; repeated rows are documents of their own. Other columns are ignored. The same rows and seed
    give the same mix.
    """
    placed, targets = numbered_documents(docs)
    last = F.greatest(F.col("first") + F.col("size") - 1, F.col("first"))
    pieces = placed.withColumn("block", F.explode(F.sequence(F.expr(f"first div {BLOCK}"), F.floor(last / BLOCK))))
    start = F.greatest(F.col("first"), F.col("block") * BLOCK)
    end = F.least(F.col("first") + F.col("size"), F.col("block") * BLOCK + F.col("words"))
    take = F.when(F.col("words").isNotNull() & (end > start), F.struct("pass", (start - F.col("first")).alias("from"), (end - F.col("first")).alias("to")))
    columns = ["row", "doc_id", "source", "size", "source_size", "target", "first"]
    return (
        pieces.join(slots(targets, seed), ["rank", "block"], "left")
        .select(*columns, take.alias("take"))
        .groupBy(*columns)
        .agg(F.coalesce(F.sum(F.col("take.to") - F.col("take.from")), F.lit(0)).alias("taken"), F.array_sort(F.collect_list("take")).alias("takes"))
        .drop("row", "first")
    )


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``: a row for each pass that takes of a document.

    Its text holds the taken words with the white space after them; ``n_chars``, if there, counts it. An id
    should stand for one document: rows that share one also share what is taken.
    """
    takes = document_takes(docs, seed).where("taken > 0").select(F.col("doc_id").alias("taken_id"), "size", "takes")
    passes = takes.withColumn("pass", F.explode(F.array_distinct("takes.pass")))
    passes = passes.withColumn("takes", F.filter("takes", lambda t: t["pass"] == F.col("pass")))
    passes = passes.withColumn("whole", F.aggregate("takes", F.lit(0).cast("long"), lambda n, t: n + t["to"] - t["from"]) == F.col("size"))
    mix = "mix" + "_" * max(map(len, docs.columns))  # a name that no column of docs has
    passes = passes.select(F.struct("taken_id", "takes", "whole").alias(mix))
    lead = F.col("text").rlike(r"^[\x20\x09-\x0D]").cast("int")
    words = F.split("text", WORD_START)
    parts = F.transform(f"{mix}.takes", lambda t: F.array_join(F.slice(words, (t["from"] + lead + 1).cast("int"), (t["to"] - t["from"]).cast("int")), ""))
    text = F.when(F.col(f"{mix}.whole"), F.col("text")).otherwise(F.array_join(parts, ""))
    mixed = docs.join(passes, docs["doc_id"] == passes[f"{mix}.taken_id"]).withColumn("text", text)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    takes = document_takes(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    return takes.select("doc_id", "size", "source_size", "target", "taken", "source")
