"""Language identification by compression.

Each language gets a raw-content zstandard dictionary made of known text. A text is in the
language whose dictionary compresses it best; when the runner-up comes close, it is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondline.llm.tables import read_table

UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Text is compressed in blocks of this many bytes, so that the dictionary counts throughout a long text.
BLOCK = 8192


def letters(text: str) -> bytes:
    """The words of ``text`` in lower case, without digits and signs."""
    return NOT_LETTERS.sub(" ", text.lower()).strip().encode("utf-8", "replace")


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = 110_000) -> dict[str, bytes]:
    """A dictionary of at most ``size`` bytes for each language of ``labelled``.

    It is fitted on a bounded sample: passages of 1,000 characters from distinct texts, drawn by a
    hash of the text, about twice as many as fill the dictionary. Rows without text or language
    teach nothing.
    """
    passage = 1000
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    distinct = F.approx_count_distinct(F.xxhash64("text"))  # copies teach nothing more
    characters = distinct * F.avg(F.least(F.length("text"), F.lit(passage)))
    totals = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(characters.alias("n")).collect()}
    if not totals:
        return {}
    rate = F.create_map(*(F.lit(x) for name, n in totals.items() for x in (name, min(1.0, 2 * size / max(n, 1)))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    spread = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - passage, F.lit(0)) + 1)
    sample = (
        rows.where(draw < rate[F.col("lang")])
        .select("lang", F.xxhash64("text").alias("drawn"), F.substring("text", spread.cast("int") + 1, F.lit(passage)).alias("part"))
        .distinct()
    )
    parts: dict[str, list[bytes]] = {name: [] for name in sorted(totals)}
    for row in sorted(sample.collect()):
        parts[row["lang"]].append(letters(row["part"]))
    return {name: b" ".join(found)[:size] for name, found in parts.items() if any(found)}


def compressors(dictionaries: dict[str, bytes], level: int) -> dict[str, zstandard.ZstdCompressor]:
    made = {}
    for name, content in dictionaries.items():
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=level)
        made[name] = zstandard.ZstdCompressor(dict_data=known, level=level, write_content_size=False)
    return made


def classify(text: str | None, by_language: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    """(language, how much smaller than the runner-up it compresses, from 0 to 1)."""
    data = letters(text or "")
    if not by_language or not any(map(str.isalpha, data.decode())):
        return UNKNOWN, 0.0
    sizes = dict.fromkeys(by_language, 0)
    for at in range(0, len(data), BLOCK):
        block = data[at : at + BLOCK]
        for name, compressor in by_language.items():
            sizes[name] += len(compressor.compress(block))
    best, *others = sorted(sizes, key=sizes.get)
    return best, 1 - sizes[best] / sizes[others[0]] if others else 1.0


def identify_languages(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    text: str = "text",
    margin: float = 0.005,
    level: int = 6,
    name: str = "language",
) -> DataFrame:
    """``docs`` with the struct column ``name``: ``lang_pred``, ``score`` and ``accepted``.

    The whole text decides. Without a letter in it, or without text, the language is ``und``. A score
    under ``margin`` is not accepted. A column of that name in ``docs`` is replaced.
    Repeated rows have equal results.
    """

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        by_language = compressors(dictionaries, level)
        for texts in batches:
            found = pd.DataFrame([classify(t, by_language) for t in texts], columns=["lang_pred", "score"])
            yield found.assign(accepted=(found["lang_pred"] != UNKNOWN) & (found["score"] >= margin))

    # Called non-deterministic, so that a filter on the result doesn't make Spark compute it twice.
    return docs.withColumn(name, predict.asNondeterministic()(F.col(text)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    dictionaries = learn_dictionaries(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score", "language.accepted")
