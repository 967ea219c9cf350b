"""Groups of spelling variants: words one edit apart, led by the most frequent.

A word is a vector of letter counts. One letter more or less moves it by a squared distance of 1, another
letter by 2. Matrix products of blocks of such vectors give all distances at once; what is near enough is
then compared letter by letter.

Blocks hold words that can be near. The letters are dealt into ``PARTS``; an edit touches two of them at
most, so near words have equal counts in some ``PARTS - 2`` of them. Words meet once for each such choice,
in the bucket that these counts are hashed to. Large buckets are cut into tiles.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondline.llm.tables import stored
from bondline.llm.words import mixed

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}
#: Letters by how common they are, so that the parts, dealt in turn, weigh about the same.
LETTERS = "etaoinsrhldcumfpgwybvkxjqz" + "".join(map(chr, range(0xC0, 0x100)))
PARTS = 4
CHOICES = list(combinations(range(PARTS), PARTS - 2))
CODES = np.zeros(256, np.int64)
CODES[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))
#: A random number for each letter; those of a choice's parts, times the letters' counts, add up to a word's key.
WEIGHTS = mixed(np.arange(1, len(LETTERS) + 1, dtype=np.uint64))
#: How many words a bucket holds on average, and a tile at most, about.
BUCKET, TILE = 2048, 8192
#: Letters compared at once.
COMPARED = 1 << 22
#: Distinct words that a task gathers before it passes their counts on.
GATHERED = 1 << 19


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each run of Latin letters occurs in all whole texts; only A-Z are lower-cased."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()

        def result() -> pd.DataFrame:
            return pd.DataFrame({"word": [w.translate(LOWER) for w in counts], "n": list(counts.values())})

        for batch in batches:
            for value in batch["text"].dropna():
                counts.update(RUN.findall(value))
                if len(counts) > GATHERED:
                    yield result()
                    counts.clear()
        if counts:
            yield result()

    parts = docs.select(F.col(text).alias("text")).mapInPandas(run, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def spell(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(lengths, codes of all letters end to end, letter counts of each word)."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = CODES[np.frombuffer("".join(words).encode("latin-1"), np.uint8)]
    cells = np.repeat(np.arange(len(words)) * len(LETTERS), lengths) + codes
    return lengths, codes, np.bincount(cells, minlength=len(words) * len(LETTERS)).reshape(-1, len(LETTERS))


def one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Which rows of letter codes are one replaced letter apart or, if ``longer`` has one more, one inserted letter."""
    if shorter.shape == longer.shape:
        return (shorter != longer).sum(1) == 1
    before = np.logical_and.accumulate(shorter == longer[:, :-1], 1)
    return (before | (shorter == longer[:, 1:])).all(1)


def near_pairs(lengths: np.ndarray, codes: np.ndarray, counts: np.ndarray, tiles: np.ndarray, rows: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words one edit apart, as row numbers, each pair once; words are in order of length.

    Of words from two tiles, only pairs across them are compared.
    """
    vectors = counts.astype(np.float32 if lengths.max() < 2048 else np.float64)  # exact sums of squares
    norms = (vectors**2).sum(1)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    across = tiles.min() != tiles.max()
    for length in np.unique(lengths):
        start, end, last = np.searchsorted(lengths, [length, length + 1, length + 2])
        spelled = codes[ends[start] : ends[end]].reshape(-1, length)
        for first, stop, far in ((start, end, 2), (end, last, 1)):
            others = codes[ends[first] : ends[stop]].reshape(stop - first, length + 2 - far)
            for at in range(start, end if stop > first else start, rows):
                block = slice(at, min(at + rows, end))
                distances = norms[block, None] + norms[first:stop] - 2 * (vectors[block] @ vectors[first:stop].T)
                left, right = np.nonzero(np.abs(distances - far) < 0.5)
                left, right = left + at, right + first
                wanted = left < right
                if across:
                    wanted &= tiles[left] != tiles[right]
                left, right = left[wanted], right[wanted]
                for part in range(0, len(left), step := max(1, COMPARED // int(length))):
                    one, other = left[part : part + step], right[part : part + step]
                    edited = one_edit(spelled[one - start], others[other - first])
                    yield one[edited], other[edited]


def met_first(counts: np.ndarray, choice: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs have ``choice`` as the first choice whose parts are equal in both."""
    change = counts[left] != counts[right]
    equal = np.stack([~change[:, part::PARTS].any(1) for part in range(PARTS)], 1)
    choices = np.stack([equal[:, parts].all(1) for parts in CHOICES], 1)
    return choices[:, choice] & (choices.argmax(1) == choice)


def compare_block(block: pd.DataFrame) -> pd.DataFrame:
    """For each word with near words in its block: how many, and the most frequent one."""
    block = block.assign(size=block["word"].str.len()).sort_values(["size", "word"], ignore_index=True)
    words, n = block["word"].to_numpy(), block["n"].to_numpy()
    lengths, codes, counts = spell(list(words))
    pairs = [(np.empty(0, np.int64),) * 2]
    for left, right in near_pairs(lengths, codes, counts, block["tile"].to_numpy()):
        first = met_first(counts, block["choice"][0], left, right)
        pairs += [(left[first], right[first]), (right[first], left[first])]
    one, other = map(np.concatenate, zip(*pairs))
    rank = np.empty(len(words), np.int64)
    rank[np.lexsort((words, -n))] = np.arange(len(words))
    order = np.lexsort((rank[other], one))
    one, other = one[order], other[order]
    one, first, near = np.unique(one, return_index=True, return_counts=True)
    best = other[first]
    return pd.DataFrame({"word": words[one], "n_near": near, "near": words[best], "near_n": n[best]})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) for each of ``words`` (word, n) that others are one edit from.

    ``near`` is the most frequent of these, the first in code-point order of equal ones. Words are distinct,
    of Latin letters, without capitals A-Z.
    """
    total = words.count()
    buckets = max(1, total // BUCKET)
    chosen = np.stack([np.where(np.isin(np.arange(len(LETTERS)) % PARTS, parts), WEIGHTS, np.uint64(0)) for parts in CHOICES], 1)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = mixed(spell(list(batch["word"]))[2].astype(np.uint64) @ chosen) % np.uint64(buckets)
            for choice in range(len(CHOICES)):
                yield batch.assign(choice=choice, bucket=keys[:, choice].astype(np.int64))

    dealt = stored(words.select("word", "n").mapInPandas(deal, "word string, n long, choice int, bucket long"))
    sizes = dealt.groupBy("choice", "bucket").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int")
    meets = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    blocks = dealt.join(sizes, ["choice", "bucket"]).withColumn("tile", tile).withColumn("other", meets)
    blocks = blocks.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
    found = blocks.groupBy("choice", "bucket", "low", "high").applyInPandas(compare_block, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n_near", "best.near", (-F.col("best.order")).alias("near_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where the forms lead that start at a word.

    Forms must not lead in circles. Each pass doubles how far every word has been followed.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(docs: DataFrame, text: str = "text", letters: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """Each distinct word of all texts with the word that it may be a misspelling of.

    Words are runs of Latin letters with only A-Z lower-cased, of ``letters`` or more and found ``least`` times or
    more. ``n_near`` other words are one inserted, deleted or replaced letter apart; ``form`` is the most frequent
    of these, if ``times`` as frequent as the word, else null; ``root`` is the last of a word's forms, itself if
    it has none. Null texts have no words; repeated rows count each time; other columns are ignored.
    """
    words = stored(count_words(docs, text).where((F.length("word") >= letters) & (F.col("n") >= least)))
    near = words.join(near_words(words), "word", "left").withColumn("leads", F.col("near_n") >= times * F.col("n"))
    known = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("leads"), F.col("near")).alias("form"), F.when(F.col("leads"), F.col("near_n")).alias("form_n")))
    roots = follow_forms(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
