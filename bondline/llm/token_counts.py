"""Token counts of a byte-level BPE vocabulary, without making the tokens.

A text is split into words. A word starts as one symbol per byte; the neighbours of lowest rank are merged
until none can be. The symbols are a linked list and the ranks of neighbours a heap, so that a word of n
bytes takes n log n steps. Each merge leaves one symbol less, so bytes less merges is the count.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from bondline.llm.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
#: The words of byte-level BPE: contractions, then letters, numbers or signs after at most one space, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Outside these ranges, libraries differ in which characters are letters yet; the tokenizer's own then splits the text.
UNSETTLED = re.compile("[^\0-\u0557\u2010-\u2027\u3001-\u3003\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]")
SPLITTER = ByteLevel(add_prefix_space=False)
#: Words are read one by one from texts of more characters, to bound memory.
LONG_TEXT = 1 << 20
#: Counts kept for words seen before: how many, and of at most how many characters.
KNOWN_WORDS, KNOWN_CHARS = 1 << 18, 64


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_characters() -> dict[str, int]:
    """Which byte each character of a vocabulary file stands for: visible ones themselves, others from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """``ranks`` of the pairs that merge, lowest first, and ``special`` strings that are one token each."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model, splitter = spec["model"], spec["pre_tokenizer"] or {}
        plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        odd = [t for t in spec["added_tokens"] if not t["special"] or t["lstrip"] or t["rstrip"] or t["single_word"]]
        if not plain or odd or spec["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"]:
            raise ValueError("not a plain byte-level BPE vocabulary")
        codes = byte_characters()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {tuple(bytes(codes[c] for c in part) for part in pair): rank for rank, pair in enumerate(pairs)}
        self.special = [t["content"] for t in spec["added_tokens"]]


def count_symbols(word: bytes, ranks: dict[tuple[bytes, bytes], int]) -> int:
    """How many symbols are left of ``word`` when no neighbours can be merged any more."""
    size = len(word)
    symbols: list[bytes | None] = [word[i : i + 1] for i in range(size)]
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    rank = ranks.get
    heap = [r * size + i for i in range(size - 1) if (r := rank((symbols[i], symbols[i + 1]))) is not None]
    heapq.heapify(heap)
    left = size
    while heap:
        lowest, i = divmod(heapq.heappop(heap), size)
        j = after[i]
        if symbols[i] is None or j == size or rank((symbols[i], symbols[j])) != lowest:
            continue  # one of the two has been merged since
        symbols[i] += symbols[j]
        symbols[j] = None
        left -= 1
        after[i] = k = after[j]
        if k < size:
            before[k] = i
            if (r := rank((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, r * size + i)
        if (h := before[i]) >= 0 and (r := rank((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, r * size + h)
    return left


class WordCounts(dict):
    """Symbols of each word, counted when first asked for; short words are remembered, up to a bound."""

    def __init__(self, ranks: dict[tuple[bytes, bytes], int]):
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        found = count_symbols(word.encode(), self.ranks)
        if len(word) <= KNOWN_CHARS:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = found
        return found


def words(text: str) -> Iterable[str]:
    if UNSETTLED.search(text):
        return (text[start:end] for _, (start, end) in SPLITTER.pre_tokenize_str(text))
    return WORDS.findall(text) if len(text) <= LONG_TEXT else map(itemgetter(0), WORDS.finditer(text))


def token_count(text: Column, vocabulary: str) -> Column:
    """The number of tokens of each whole text, by the vocabulary file at that path.

    Equals what the tokenizers library gives without begin or end tokens: a special string inside a text is
    one token. Null and empty texts have none. The file is read once, where the plan is made.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = file.read()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Vocabulary(content)
        counts = WordCounts(known.ranks)
        special = re.compile("|".join(map(re.escape, known.special)) or r"(?!)")
        for texts in batches:
            parts = (special.split(t or "") for t in texts)
            yield pd.Series([len(p) - 1 + sum(sum(map(counts.__getitem__, words(x))) for x in p) for p in parts], dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, root: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether its tokens are over ``limit``."""
    docs = read_table(spark, root, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), vocabulary_path()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
