"""Removal of long passages that repeat across documents, found by recompression.

Every text is rewritten in rounds: runs of one symbol, then pairs of symbols, get a name that depends on
their content alone, so equal passages have the same symbols inside wherever they stand. Symbols of
several documents reveal where repeats can be; there every window of words is compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from bondline.llm.tables import read_table, stored
from bondline.llm.words import byte_hashes, covered, find_words, mixed, span_hashes, windows

#: After so many rounds a symbol stands for about six words, and hardly any needs over 50 to be certain.
ROUNDS = 6
FAR = 1 << 40


class Symbols(NamedTuple):
    """Names, the word positions from ``left`` to ``right`` that determine each, and the text of each."""

    names: np.ndarray
    left: np.ndarray
    right: np.ndarray
    owner: np.ndarray


def neighbours(s: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """How far the symbols before and after each one reach; beyond a text's edge it is unknown."""
    same = s.owner[1:] == s.owner[:-1]
    return np.append(-FAR, np.where(same, s.left[:-1], -FAR))[: len(s.names)], np.append(np.where(same, s.right[1:], FAR), FAR)[-len(s.names) :]


def name_runs(s: Symbols) -> Symbols:
    """Runs of one symbol become one symbol."""
    new = np.ones(len(s.names), bool)
    new[1:] = (s.names[1:] != s.names[:-1]) | (s.owner[1:] != s.owner[:-1])
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(new)) - 1
    times = (last - begin + 1).astype(np.uint64)
    names = np.where(times > 1, mixed(s.names[begin] + times * np.uint64(0x9E3779B97F4A7C15)), s.names[begin])
    before, after = neighbours(s)
    return Symbols(names, np.minimum(s.left[begin], before[begin]), np.maximum(s.right[last], after[last]), s.owner[begin])


def name_pairs(s: Symbols, salt: int) -> Symbols:
    """A hash makes each symbol a left or a right one; a left one and a right one after it become one."""
    is_left = mixed(s.names + np.uint64(salt + 77)) & np.uint64(1) == 1
    joins = np.zeros(len(s.names), bool)
    joins[:-1] = is_left[:-1] & ~is_left[1:] & (s.owner[1:] == s.owner[:-1])
    joined = np.append(False, joins[:-1])[: len(joins)]
    before, after = neighbours(s)
    # one that stays alone is certain only once its neighbour on the open side is known
    left = np.where(~is_left & ~joined, np.minimum(s.left, before), s.left)
    right = np.where(is_left & ~joins, np.maximum(s.right, after), s.right)
    begin = np.flatnonzero(~joined)
    last = begin + joins[begin]
    pairs = mixed(s.names[begin] * np.uint64(3) + mixed(s.names[last] + np.uint64(salt)))
    return Symbols(np.where(joins[begin], pairs, s.names[begin]), left[begin], right[last], s.owner[begin])


def recompress(words: np.ndarray, first: np.ndarray, width: int) -> Symbols:
    """The symbols that ``width`` words or fewer determine; every other name of them is enough to tell texts apart."""
    at = np.arange(len(words))
    symbols = Symbols(words, at, at + 1, np.repeat(np.arange(len(first) - 1), np.diff(first)))
    for salt in range(ROUNDS):
        if salt % 3 == 0:
            symbols = name_runs(symbols)
        symbols = name_pairs(symbols, salt)
    kept = (symbols.right - symbols.left <= width) & (symbols.names & np.uint64(1) == 0)
    return Symbols(*(column[kept] for column in symbols))


def lists(values: np.ndarray, owner: np.ndarray, size: int) -> pa.ListArray:
    """``values``, sorted by ``owner``, as one list for each of ``size`` owners."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(size + 1)).astype(np.int32)), pa.array(values))


def name_passages(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_words, text_a, text_b, names, known): a hash of the word sequence, and the symbols' names.

    What a task can settle alone doesn't travel: only the first of several equal texts has names, and a name
    found in several texts of a batch is ``known`` to all of them to be shared, and is sent on by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            for found in find_words(batch.column(1)):
                hashes, first = byte_hashes(found.data, found.starts, found.ends), found.first
                keys = [span_hashes(hashes, first[:-1], first[1:], base).view(np.int64) for base in (0, 1)]
                fresh = np.zeros(len(first) - 1, bool)
                for i, key in enumerate(zip(keys[0].tolist(), keys[1].tolist())):
                    if first[i + 1] - first[i] >= width and key not in seen:
                        seen.add(key)
                        fresh[i] = True
                symbols = recompress(hashes, first, width)
                kept = fresh[symbols.owner]
                names, owner = symbols.names[kept], symbols.owner[kept]
                order = np.lexsort((owner, names))
                names, owner = names[order], owner[order]
                new = np.append(True, (names[1:] != names[:-1]) | (owner[1:] != owner[:-1]))[: len(names)]
                names, owner = names[new], owner[new]
                leads = np.append(True, names[1:] != names[:-1])[: len(names)]
                several = ~leads | np.append(~leads[1:], False)[: len(names)]
                columns = [batch.column(0)[found.rows], pa.array(np.diff(first)), *map(pa.array, keys)]
                for part in (leads, several):
                    order = np.argsort(owner[part], kind="stable")
                    columns.append(lists(names[part][order].view(np.int64), owner[part][order], len(fresh)))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "text_a", "text_b", "names", "known"])

    types = "doc_id long, n_words long, text_a long, text_b long, names array<long>, known array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, types)


def candidate_windows(docs: DataFrame, width: int) -> DataFrame:
    """(window, doc_id, at, run, settled) of ``docs`` (doc_id, text, shared).

    Left out are windows that hold a symbol which no other document has. ``settled`` rows stand for ``run``
    windows from ``at`` on that a smaller document of the same batch has too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            shared = batch.column(2)
            for found in find_words(batch.column(1)):
                hashes, first = byte_hashes(found.data, found.starts, found.ends), found.first
                symbols = recompress(hashes, first, width)
                here = shared[found.rows]
                owner = np.repeat(np.arange(len(here)), np.diff(here.offsets.to_numpy()))
                common = mixed(here.flatten().to_numpy().view(np.uint64) ^ mixed(owner.astype(np.uint64)))
                own = ~np.isin(mixed(symbols.names ^ mixed(symbols.owner.astype(np.uint64))), common)
                out = covered(np.maximum(symbols.right[own] - width, 0), symbols.left[own] + 1, len(hashes))
                at = windows(first, width)
                at = at[~out[at]]
                text = np.searchsorted(first, at, "right") - 1
                window, doc = span_hashes(hashes, at, at + width), ids[found.rows][text]
                order = np.lexsort((doc, window))
                lead = np.append(True, window[order][1:] != window[order][:-1])[: len(order)]
                least = doc[order][np.flatnonzero(lead)][np.cumsum(lead) - 1] if len(order) else doc
                settled = np.zeros(len(at), bool)
                settled[order] = doc[order] > least
                # settled windows that follow one another become one row
                starts = np.append(True, (np.diff(at) != 1) | (np.diff(text) != 0) | ~settled[1:] | ~settled[:-1])[: len(at)]
                begin = np.flatnonzero(starts)
                length = np.diff(np.append(begin, len(at)))
                window = np.where(settled, mixed(window ^ mixed(doc.astype(np.uint64))), window)[begin]
                place = (at - first[text])[begin]
                columns = [window.view(np.int64), doc[begin], place.astype(np.int32), length.astype(np.int32), settled[begin]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["window", "doc_id", "at", "run", "settled"])

    return docs.select("doc_id", "text", "shared").mapInArrow(run, "window long, doc_id long, at int, run int, settled boolean")


def drop_words(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of ``docs`` (doc_id, text, copy, repeats)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for text, copy, repeats in zip(*(batch.column(i) for i in (1, 2, 3))):
                words = (text.as_py() or "").encode().split()
                total = len(words)
                if copy.as_py():
                    words = []
                elif repeats.is_valid:
                    spans = repeats.values.flatten()
                    at, length = (part.to_numpy().astype(np.int64) for part in spans)
                    words = list(compress(words, ~covered(at, at + length + width - 1, total)))
                made.append((total, total - len(words), b" ".join(words).decode()))
            columns = [pa.array(c, t) for c, t in zip(zip(*made), (pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_removed", "kept_text"])

    return docs.select("doc_id", "text", "copy", "repeats").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string")


def remove_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text): every text without what a smaller document has too.

    A word goes when it lies in ``width`` consecutive words that also stand in a document with a smaller
    id. The input decides, not what is left of it. Kept words are joined by one space; null texts are
    empty. Rows with the same id count as one document: they do not remove from each other. Equal 64-bit
    hashes of windows are taken for equal windows. Other columns are ignored.
    """
    named = stored(name_passages(docs, width))
    long_ones = named.where(F.col("n_words") >= width)
    first = long_ones.groupBy("text_a", "text_b").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = long_ones.select("doc_id", "text_a", "text_b").join(stored(first), ["text_a", "text_b"]).where("doc_id <> first")
    copies = stored(copies.select("doc_id", "first").distinct())

    by_name = W.partitionBy("name").orderBy("doc_id")
    names = named.select("doc_id", F.explode("names").alias("name"))
    beside = names.select("doc_id", "name", F.lag("doc_id").over(by_name).alias("before"), F.lead("doc_id").over(by_name).alias("after"))
    shared = beside.where("before IS NOT NULL OR after IS NOT NULL").select("doc_id", "name")
    shared = shared.unionByName(named.select("doc_id", F.explode("known").alias("name")))
    # the first of equal texts stands for all, whichever of them sent the names
    shared = shared.join(copies, "doc_id", "left").select(F.coalesce("first", "doc_id").alias("doc_id"), "name")
    shared = shared.groupBy("doc_id").agg(F.collect_list("name").alias("shared"))

    marked = shared.unionByName(copies.select("doc_id", F.lit(True).alias("copy")), allowMissingColumns=True)
    searched = docs.select("doc_id", "text").join(marked, "doc_id", "left").where("copy IS NULL")
    found = candidate_windows(searched.withColumn("shared", F.coalesce("shared", F.array().cast("array<bigint>"))), width)
    least = F.min("doc_id").over(W.partitionBy("window").orderBy("doc_id").rowsBetween(W.unboundedPreceding, W.currentRow))
    repeated = found.withColumn("least", least).where("settled OR least < doc_id")
    repeats = stored(repeated.groupBy("doc_id").agg(F.collect_list(F.struct("at", "run")).alias("repeats")))
    marks = repeats.withColumn("copy", F.lit(False)).unionByName(copies.select("doc_id", F.lit(True).alias("copy")), allowMissingColumns=True)
    return drop_words(docs.select("doc_id", "text").join(marks, "doc_id", "left"), width)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 50 words that an earlier one has."""
    kept = remove_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
