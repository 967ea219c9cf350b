"""Quality rules: counts of bad signs in a text, and perplexity bands per language.

The perplexity comes from a modified Kneser-Ney model over byte n-grams. The model is a table of all
n-grams of all documents, whatever its size. Documents are packed into parts; each part's n-grams are
joined with the model, so that a task holds only what its own texts need. A document whose perplexity is
far outside that of its language is rejected: too high is noise, too low is filler.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondline.llm.tables import read_table, stored
from bondline.llm.words import LOWER, Words, byte_hashes, covered, find_words, mixed, span_hashes, text_runs, windows

ORDER = 5
#: A task that counts n-grams passes on its sums when it holds more than this many.
HELD_NGRAMS = 4_000_000
#: Bytes of text that are scored together, about. Large parts have most n-grams in common, so fewer are moved.
PART_BYTES = 1 << 24
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
#: Letters in lower case, digits as one, white space as one.
FOLDED = LOWER.copy()
FOLDED[48:58] = 48
FOLDED[9:14] = 32


def packed_ngrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, it and the ORDER - 1 before it in its text as one number; a text begins with zeros."""
    codes = FOLDED[data].astype(np.uint64)
    packed = codes.copy()
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, ORDER):
        earlier = np.zeros_like(codes)
        earlier[back:] = codes[:-back]
        packed |= np.where(place >= back, earlier, np.uint64(0)) << np.uint64(8 * back)
    return packed


def count_ngrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """(ngram, count) over the whole texts of all ``docs``; each task adds up its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts)], ["ngram", "count"])

        for batch in batches:
            for _, data, offsets in text_runs(batch.column(0)):
                new, times = np.unique(packed_ngrams(data, offsets), return_counts=True)
                together, where = np.unique(np.concatenate([keys, new]), return_inverse=True)
                added = np.zeros(len(together), np.int64)
                np.add.at(added, where, np.concatenate([counts, times]))
                keys, counts = together, added
                if len(keys) > HELD_NGRAMS:
                    yield result()
                    keys, counts = keys[:0], counts[:0]
        yield result()

    return docs.select(text).mapInArrow(run, "ngram long, count long").groupBy("ngram").agg(F.sum("count").alias("count"))


def last_bytes(ngram: str, n: int) -> Column:
    return F.col(ngram).bitwiseAND(F.lit((1 << 8 * n) - 1))


class KneserNey(NamedTuple):
    """Interpolated modified Kneser-Ney over all n-grams up to ``ORDER``."""

    levels: DataFrame  # (n, ngram, count); below the highest order, the different bytes before an n-gram
    discounts: dict[int, list[float]]  # by n, of counts 1, 2 and from 3 on

    def probability(self, grams: DataFrame, n: int = ORDER) -> DataFrame:
        """(ngram, probability) of the last byte after the others, for distinct ``grams`` of n bytes, known or not."""
        if n == 0:
            return grams.select("ngram", F.lit(1 / 256).alias("probability"))
        once, twice, more = map(F.lit, self.discounts[n])
        discount = F.when(F.col("count") == 1, once).when(F.col("count") == 2, twice).otherwise(more)
        level = self.levels.where(F.col("n") == n).select("ngram", "count", discount.alias("discount"))
        context = F.shiftright("ngram", 8).alias("context")
        contexts = level.groupBy(context).agg(F.sum("count").alias("total"), F.sum("discount").alias("left"))
        shorter = last_bytes("ngram", n - 1)
        below = self.probability(grams.select(shorter.alias("ngram")).distinct(), n - 1)
        below = below.select(F.col("ngram").alias("shorter"), F.col("probability").alias("below"))
        found = grams.select("ngram", context, shorter.alias("shorter")).join(level, "ngram", "left")
        found = found.join(contexts, "context", "left").join(below, "shorter")
        own = F.coalesce(F.col("count") - F.col("discount"), F.lit(0.0))
        return found.select("ngram", F.coalesce((own + F.col("left") * F.col("below")) / F.col("total"), "below").alias("probability"))


def fit_model(docs: DataFrame, text: str = "text") -> KneserNey:
    """The model of all ``docs``."""
    level = stored(count_ngrams(docs, text))
    levels = level.select(F.lit(ORDER).alias("n"), "ngram", "count")
    for n in range(ORDER - 1, 0, -1):
        level = level.groupBy(last_bytes("ngram", n).alias("ngram")).agg(F.count("*").alias("count"))
        levels = levels.union(level.select(F.lit(n), "ngram", "count"))
    levels = stored(levels)
    sizes = levels.groupBy("n", F.least("count", F.lit(5)).alias("k")).agg(F.count("*").alias("size")).collect()
    discounts = {}
    for n in range(1, ORDER + 1):
        found = [sum(r["size"] for r in sizes if (r["n"], r["k"]) == (n, k)) for k in (1, 2, 3, 4)]
        share = found[0] / max(found[0] + 2 * found[1], 1)
        discounts[n] = [min(float(k), max(0.0, k - (k + 1) * share * found[k] / found[k - 1])) if found[k - 1] else 0.0 for k in (1, 2, 3)]
    return KneserNey(levels, discounts)


def per_text(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between successive ``edges``."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[edges[1:]] - sums[edges[:-1]]


def repeated_lines(words: Words) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    data, texts = words.data, words.texts
    begin = np.unique(np.concatenate([texts[:-1], np.flatnonzero(data == 10) + 1]))
    begin = begin[begin < len(data)]
    end = np.append(begin[1:], len(data))
    end = end - (data[end - 1] == 10)
    full = np.searchsorted(words.starts, begin) < np.searchsorted(words.starts, end)
    begin, end = begin[full], end[full]
    owner = np.searchsorted(texts, begin, "right") - 1
    lines = mixed(byte_hashes(data, begin, end) ^ mixed(owner.astype(np.uint64) + np.uint64(1)))
    first = np.unique(lines, return_index=True)[1]
    return np.bincount(owner, minlength=len(texts) - 1) - np.bincount(owner[first], minlength=len(texts) - 1)


def repeated_words(words: Words, width: int = 8) -> np.ndarray:
    """Per text, the words in runs of ``width`` words that it has twice or more."""
    n_words = len(words.starts)
    at = windows(words.first, width)
    owner = np.searchsorted(words.first, at, "right") - 1
    hashes = span_hashes(byte_hashes(words.data, words.starts, words.ends), at, at + width)
    _, where, times = np.unique(mixed(hashes ^ mixed(owner.astype(np.uint64) + np.uint64(1))), return_inverse=True, return_counts=True)
    again = at[times[where] > 1]
    return per_text(covered(again, again + width, n_words), words.first)


def packed_rows(docs: DataFrame) -> DataFrame:
    """(part, rows): the rows of ``docs`` as read, in compressed runs of about ``PART_BYTES`` of ``text``.

    Texts move between tasks at a fraction of their size. A part is named by what it holds.
    """

    def pack(runs: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, runs[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
            for run in runs:
                out.write_batch(run)
        rows = sink.getvalue().to_pybytes()
        name = int.from_bytes(hashlib.blake2b(rows, digest_size=8).digest(), "little", signed=True)
        return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([rows], pa.binary())], ["part", "rows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for rows, data, _ in text_runs(batch.column("text")):
                held.append(batch.slice(rows.start, rows.stop - rows.start))
                size += len(data)
                if size >= PART_BYTES:
                    yield pack(held)
                    held, size = [], 0
        if held:
            yield pack(held)

    return docs.mapInArrow(run, "part long, rows binary")


def unpacked(part: pa.Table) -> Iterator[pa.RecordBatch]:
    """The rows of a part, as ``packed_rows`` took them."""
    for rows in part["rows"]:
        yield from pa.ipc.open_stream(rows.as_buffer())


#: How far the quartiles of a band are from its median at least, as a share of it.
LEAST_SPREAD = 0.01
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure_texts(docs: DataFrame, model: KneserNey, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` of each row of ``docs``, the counts of its whole text, and ``surprise``: nats a byte.

    ``model`` is that of ``docs``, or of more documents. Null texts count as empty; an empty text has no
    surprise. Other columns are ignored.
    """
    names = [f"key{i}" for i in range(len(keys))]

    def ngrams(part: pa.Table) -> pa.Table:
        found = [np.unique(packed_ngrams(data, offsets)) for batch in unpacked(part) for _, data, offsets in text_runs(batch.column("text"))]
        grams = np.unique(np.concatenate(found)).astype(np.int64)
        return pa.table({"part": np.full(len(grams), part["part"][0].as_py()), "ngram": grams})

    def measure(part: pa.Table, scored: pa.Table) -> pa.Table:
        order = np.argsort(scored["ngram"].to_numpy())
        known, scores = scored["ngram"].to_numpy()[order].astype(np.uint64), scored["score"].to_numpy()[order]
        found, held = [], []
        for batch in unpacked(part):
            held.append(batch.select(names))
            for words in find_words(batch.column("text")):
                data, texts = words.data, words.texts
                letters = ((data & 0xC0) != 0x80) & (np.isin(data, (32, *range(9, 14)), invert=True))
                logs = scores[np.searchsorted(known, packed_ngrams(data, texts))] if len(data) else np.zeros(0)
                surprise = -per_text(logs, texts) / np.maximum(np.diff(texts), 1)
                found.append((np.diff(words.first), per_text(letters, texts), per_text(SYMBOLS[data], texts), repeated_lines(words), repeated_words(words), surprise, np.diff(texts) == 0))
        columns = [np.concatenate(c) for c in zip(*found)]
        counts = [pa.array(c.astype(np.int64)) for c in columns[:5]]
        surprise = pa.array(columns[5], mask=columns[6].astype(bool))
        rows = pa.Table.from_batches(held)
        return pa.table([*rows.columns, *counts, surprise], names=[*names, *MEASURES, "surprise"])

    narrow = docs.select(*(F.col(k).alias(name) for k, name in zip(keys, names)), F.col(text).alias("text"))
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in narrow.schema[: len(keys)])
    parts = packed_rows(narrow)
    known = model.levels.where(F.col("n") == ORDER).select("ngram")
    scores = stored(model.probability(known).select("ngram", F.log("probability").alias("score")))
    scored = parts.groupBy("part").applyInArrow(ngrams, "part long, ngram long").join(scores, "ngram")
    measured = parts.groupBy("part").cogroup(scored.groupBy("part")).applyInArrow(measure, f"{types}, {', '.join(f'{m} long' for m in MEASURES)}, surprise double")
    return measured.toDF(*keys, *MEASURES, "surprise")


def judge(measured: DataFrame, width: float = 4.0) -> DataFrame:
    """``measured`` with ``base_failed``, the band of its language (``low``, ``high``) and ``kept``.

    A band reaches ``width`` times as far from the median as the quartiles of those distinct texts of the
    language that pass the base rules, so that neither a few per cent of noise nor many copies of one text
    move it. Quartiles count as ``LEAST_SPREAD`` of the median away from it at least. A null language has a band
    of its own.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    points = F.percentile_approx("surprise", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(10_000))
    texts = judged.where("NOT base_failed").select("lang", "n_words", F.round("surprise", 9).alias("surprise")).distinct()
    bands = texts.groupBy(F.col("lang").alias("band")).agg(points.alias("at"))
    low, middle, high = (F.col("at")[i] for i in range(3))
    least = LEAST_SPREAD * middle
    bands = bands.select("band", (middle - width * F.greatest(middle - low, least)).alias("low"), (middle + width * F.greatest(high - middle, least)).alias("high"))
    within = F.coalesce(F.col("surprise").between(F.col("low"), F.col("high")), F.lit(True))
    return judged.join(bands, F.col("lang").eqNullSafe(F.col("band")), "left").drop("band").withColumn("kept", ~F.col("base_failed") & within)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, perplexity and verdict for every document."""
    docs = read_table(spark, root, "documents")
    measured = stored(measure_texts(docs, fit_model(docs), ["doc_id", "lang"]))
    return judge(measured).select("doc_id", *MEASURES, "base_failed", "kept", F.exp("surprise").alias("perplexity"), "low", "high")
