"""SentencePiece encoding and decoding of texts of any length.

A long text is cut into chunks that are encoded apart. What one chunk leaves to the next is only which
piece lies across the seam. A chunk's transfer matrix says, for each piece across its first seam and each
across its last, whether the model's pieces can lead from one to the other: 0 if so, minus infinity if
not. Such matrices combine in the max-plus sense, in any grouping; the one path left through a text gives
every seam its piece, and each chunk is then encoded alone, with the same result as the whole.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from bondline.llm.tables import read_table, stored

MODEL = "piece_bpe_32k.model"
#: Characters of a chunk.
CHUNK = 1 << 15
SPACE, NO_PIECE = "▁", "￿"


def model_path(folder: str | None = None) -> str:
    """The model's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


class Pieces:
    """A byte-pair SentencePiece model with byte fallback, without the space that it puts before a text."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        proto.normalizer_spec.add_dummy_prefix = False
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.scores = {p.piece: p.score for p in proto.pieces if p.type in (1, 4)}
        self.longest = max(map(len, self.scores))
        by_byte = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == 6}
        self.literal = [by_byte[b] for b in SPACE.encode()]
        self.bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == 6 else b"" if p.type in (2, 3) else p.piece.replace(SPACE, " ").encode() for p in proto.pieces]
        self.split, self.follows = cache(self.split), cache(self.follows)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text. The sign that stands for a space in pieces is written in bytes where a text has it."""
        if not any(SPACE in t for t in texts):
            return self.processor.encode(texts, num_threads=1)
        found = []
        for text in texts:
            first, *others = self.processor.encode(text.split(SPACE), num_threads=1)
            for ids in others:
                first += self.literal + ids
            found.append(first)
        return found

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))

    def split(self, text: str) -> tuple[str, ...]:
        """The pieces of a short text: the best-scored neighbours are merged first, from the left."""
        parts = list(text)
        while True:
            best = max(((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))), default=(-np.inf, 0))
            if best[0] == -np.inf:
                return tuple(parts)
            parts[-best[1] : 2 - best[1]] = ["".join(parts[-best[1] : 2 - best[1]])]

    def follows(self, one: str, other: str) -> bool:
        """Whether two pieces stay as they are side by side; a text's pieces are those that all do."""
        return not one or self.split(one + other) == (one, other)

    def across(self, before: str, after: str) -> list[tuple[int, int]]:
        """Pieces that can hold the last character of ``before``, as (start, end) from the seam on."""
        near, seam = before[-self.longest :] + after[: self.longest], min(len(before), self.longest)
        spans = ((s, e) for s in range(seam) for e in range(seam, min(s + self.longest, len(near)) + 1))
        return [(s - seam, e - seam) for s, e in spans if len(self.split(near[s:e])) == 1]

    def walk(self, text: str, ends: dict[int, list[tuple[int, int]]], start: int, stop: int) -> None:
        """Extends ``ends`` from ``start`` up to ``stop``: the pieces (start, origins) that end at a position.

        ``origins`` is a bit set of the pieces across the first seam from which a path leads there.
        """
        for end in range(start + 1, stop + 1):
            for begin in range(max(start, end - self.longest), end):
                if (before := ends.get(begin)) and len(self.split(piece := text[begin:end])) == 1:
                    origins = 0
                    for earlier, bits in before:
                        if self.follows(text[earlier:begin], piece):
                            origins |= bits
                    if origins:
                        ends.setdefault(end, []).append((begin, origins))

    def transfer(self, before: str, body: str, after: str) -> np.ndarray:
        """Which pieces across the last seam can be reached from which across the first, as a matrix.

        A text's beginning and end count as one piece. No piece goes on over a space that follows another
        character, so that only the words at the seams need a search.
        """
        text, start = before + body + after, len(before)
        stop = start + len(body)
        origins = self.across(before, body + after) if before else [(0, 0)]
        targets = self.across(before + body, after) if after else [(None, 0)]
        ends: dict[int, list[tuple[int, int]]] = {}
        for i, (s, e) in enumerate(origins):
            ends.setdefault(start + e, []).append((start + s, 1 << i))
        breaks = [i for i in range(start + self.longest, stop - self.longest) if text[i] == SPACE != text[i - 1]]
        reach = None
        if breaks:
            self.walk(text, ends, start, breaks[0])
            reach = 0
            for _, bits in ends.get(breaks[0], []):
                reach |= bits
            start, ends = breaks[-1], {breaks[-1]: [(breaks[-1], 1)]}
        self.walk(text, ends, start, len(text))
        matrix = np.full((len(origins), len(targets)), -np.inf)
        for j, (s, e) in enumerate(targets):
            bits = 0
            for begin, found in ends.get(stop + e, []):
                if s is None or begin == stop + s:
                    bits |= found
            bits = (reach if bits else 0) if reach is not None else bits
            matrix[[i for i in range(len(origins)) if bits >> i & 1], j] = 0
        return matrix


def signs(text: str) -> str:
    """``text`` as pieces spell it."""
    return text.replace(SPACE, NO_PIECE).replace(" ", SPACE)


def combine(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The max-plus product of two transfer matrices."""
    return (one[:, :, None] + other[None]).max(1)


def resolve(matrices: list[np.ndarray]) -> list[int]:
    """For each seam between chunks, the piece across it on the path through all ``matrices``."""
    before, after = [matrices[0]], [matrices[-1]]
    for matrix in matrices[1:-1]:
        before.append(combine(before[-1], matrix))
    for matrix in matrices[-2:0:-1]:
        after.append(combine(matrix, after[-1]))
    return [int((b[0] + a[:, 0]).argmax()) for b, a in zip(before, reversed(after))]


def cut(docs: DataFrame, size: int) -> DataFrame:
    """Chunks of ``size`` characters (copy, doc_id, chunk, before, body, after) with what lies around them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["doc_id"], batch["text"]):
                text, copy = " " + text, uuid.uuid4().hex
                starts = range(0, len(text), size)
                for some in (starts[i : i + 64] for i in range(0, len(starts), 64)):
                    rows = [(copy, key, s // size, text[max(0, s - 64) : s], text[s : s + size], text[s + size : s + size + 64]) for s in some]
                    yield pd.DataFrame(rows, columns=["copy", "doc_id", "chunk", "before", "body", "after"])

    return docs.mapInPandas(run, "copy string, doc_id long, chunk int, before string, body string, after string")


def encode_documents(docs: DataFrame, path: str, size: int = CHUNK) -> DataFrame:
    """(doc_id, chunk, ids): the token ids of each text of ``docs`` (doc_id, text), chunk by chunk.

    Texts up to ``size`` characters are one chunk, with no seam to resolve. Null and empty texts have one
    chunk without ids. Repeated rows are encoded each. Other columns are ignored. ``path`` is the model's
    file on the driver.
    """
    with open(path, "rb") as file:
        model = file.read()
    docs = docs.select("doc_id", "text")
    long_ones = F.length("text") >= size

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = Pieces(model)
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch.iloc[start : start + 500]
                yield some[["doc_id", "chunk"]].assign(ids=pieces.encode(some["text"].tolist()))

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = Pieces(model)
        for batch in batches:
            rows = []
            for copy, chunk, *texts in zip(*(batch[c] for c in ("copy", "chunk", "before", "body", "after"))):
                before, body, after = map(signs, texts)
                matrix = pieces.transfer(before, body, after)
                seam = pieces.across(before, body + after) if before else [(0, 0)]
                rows.append((copy, chunk, matrix.shape[1], matrix.ravel(), [s if e else 0 for s, e in seam]))
            yield pd.DataFrame(rows, columns=["copy", "chunk", "width", "matrix", "starts"])

    def seams(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        found = resolve([m.reshape(-1, w) for m, w in zip(rows["matrix"], rows["width"])]) if len(rows) > 1 else []
        starts = [0] + [int(s[i]) for s, i in zip(rows["starts"].iloc[1:], found)]
        return pd.DataFrame({"copy": rows["copy"], "chunk": rows["chunk"], "from": starts, "to": [*starts[1:], 0]})

    short = docs.where(F.coalesce(~long_ones, F.lit(True)))
    spaced = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).otherwise("")
    whole = short.select("doc_id", F.lit(0).alias("chunk"), spaced.alias("text"))
    # Stored before they are shuffled: a task that runs again draws other copy ids.
    chunks = stored(cut(docs.where(long_ones), size)).repartition("copy", "chunk")
    moved = chunks.mapInPandas(matrices, "copy string, chunk int, width int, matrix array<double>, starts array<int>")
    moved = moved.groupBy("copy").applyInPandas(seams, "copy string, chunk int, from int, to int")
    start = F.when(F.col("from") < 0, F.expr("right(before, -from)")).otherwise("")
    own = F.concat(start, F.expr("left(body, length(body) + to)"))
    resolved = chunks.join(moved, ["copy", "chunk"]).select("doc_id", "chunk", own.alias("text"))
    return whole.unionByName(resolved).mapInPandas(encode, "doc_id long, chunk int, ids array<int>")


def decoder(path: str):
    """A column function from token ids to the bytes that they stand for. ``path`` is the model's file on the driver."""
    with open(path, "rb") as file:
        model = file.read()

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = Pieces(model)
        for ids in batches:
            yield ids.map(pieces.decode)

    return decode


def decode_documents(tokens: DataFrame, path: str) -> DataFrame:
    """(doc_id, text) of ``tokens`` as ``encode_documents`` gives them; ids must be those of one row each.

    A null text comes back empty; every other one as it was.
    """
    parts = tokens.select("doc_id", "chunk", decoder(path)("ids").alias("part"))
    joined = parts.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "part"))).alias("parts"))
    text = F.aggregate("parts", F.lit(b""), lambda text, part: F.concat(text, part["part"]))
    return joined.select("doc_id", F.substring(text.cast("string"), 2, 2**31 - 1).alias("text"))


def document_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Token ids of all documents, in chunks, with length and checksum of the text that they decode to.

    The decoded text of a document's first chunk has one space before the document's own text.
    """
    path = model_path(folder)
    tokens = encode_documents(read_table(spark, root, "documents"), path).withColumn("part", decoder(path)("ids"))
    return tokens.select(
        "doc_id", "chunk", F.size("ids").alias("n_tokens"), "ids",
        F.length(F.col("part").cast("string")).cast("long").alias("decoded_chars"), F.crc32("part").alias("decoded_crc32"),
    )
