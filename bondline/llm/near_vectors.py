"""Near-duplicate embeddings by an inverted multi-index.

Each half of a vector has a codebook of its own; pairs of codes form a grid of cells. Every vector lies in
one cell and visits the cells nearest to it, as many as it takes to find the wanted share of neighbours,
and cosines are then computed exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondline.llm.components import connected_components
from bondline.llm.tables import read_table, stored

#: Vectors that codebooks are fitted on, at most; vectors in a cell on average; codes of a codebook, at most.
SAMPLE, CELL, CODES = 20_000, 48, 2048
#: Cells that each vector visits at least; small tables have no more.
LEAST_CELLS = 16
#: Members of a grid row that one task holds; visitors are read as a stream.
HELD = 20_000


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def distances(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ codes.T + (codes**2).sum(1)


def fit_codebook(points: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """``size`` centres by k-means; one that loses all its points stays where it is."""
    codes = points[np.linspace(0, len(points) - 1, size).astype(int)].copy()
    for _ in range(rounds):
        nearest = distances(points, codes).argmin(1)
        sums, counts = np.zeros_like(codes), np.bincount(nearest, minlength=size)
        np.add.at(sums, nearest, points)
        codes[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return codes


def cells_to_visit(points: np.ndarray, codebooks: list[np.ndarray], cosine: float, recall: float) -> int:
    """How many nearest cells hold the given share of neighbours that are just similar enough.

    Measured on made neighbours: each of up to 500 points is turned by the angle of ``cosine``, at random.
    """
    draw = np.random.default_rng(0)
    points = points[:500]
    turned = draw.standard_normal(points.shape)
    turned = unit(turned - (turned * points).sum(1, keepdims=True) * points)
    other = cosine * points + np.sqrt(1 - cosine**2) * turned
    half = points.shape[1] // 2
    to = [distances(points[:, part], c) for part, c in zip((slice(half), slice(half, None)), codebooks)]
    at = [distances(other[:, part], c).argmin(1) for part, c in zip((slice(half), slice(half, None)), codebooks)]
    ranks = [(np.searchsorted(np.sort(b), a[u] + b[v] - a, "right")).sum() for a, b, u, v in zip(*to, *at)]
    return int(np.ceil(np.quantile(ranks, recall)))


def nearest_cells(first: np.ndarray, second: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` cells of least summed distance for each point, as codes of both halves.

    The multi-sequence order: a cell whose codes are i-th and j-th nearest has at least i * j cells before
    it, itself included, so that only those with i * j <= count come into question.
    """
    size = first.shape[1]
    count = min(count, size * size)
    i, j = np.array([(a, b) for a in range(size) for b in range(min(size, count // (a + 1)))]).T
    one, two = first.argsort(1, kind="stable"), second.argsort(1, kind="stable")
    sums = np.take_along_axis(first, one, 1)[:, i] + np.take_along_axis(second, two, 1)[:, j]
    best = np.argpartition(sums, count - 1, axis=1)[:, :count] if count < len(i) else np.tile(np.arange(len(i)), (len(sums), 1))
    return np.take_along_axis(one, i[best], 1), np.take_along_axis(two, j[best], 1)


def place(vectors: DataFrame, codebooks: list[np.ndarray], count: int, splits: dict[int, int]) -> DataFrame:
    """Rows of the grid: each vector once where it lies, and once in every grid row that it visits.

    ``splits`` has the crowded grid rows: their members are dealt to several parts, which all get the visitors.
    """
    schema = f"row int, part int, visits boolean, id long, weight long, vector {vectors.schema['vector'].dataType.simpleString()}, cells array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                ids, vectors = batch.column(0).to_numpy(), batch.column(2)
                points = unit(vectors.flatten().to_numpy().astype(np.float64).reshape(len(ids), -1))
                half = points.shape[1] // 2
                to = distances(points[:, :half], codebooks[0]), distances(points[:, half:], codebooks[1])
                own = to[0].argmin(1), to[1].argmin(1)
                rows, cells = nearest_cells(*to, count)
                who = np.repeat(np.arange(len(ids)), rows.shape[1])
                order = np.lexsort((rows.ravel(), who))
                who, rows, cells = who[order], rows.ravel()[order], cells.ravel()[order]
                begin = np.flatnonzero(np.diff(who, prepend=-1) | np.diff(rows, prepend=-1))
                grid_row, visitor = rows[begin], who[begin]
                parts = np.array([splits.get(r, 1) for r in grid_row.tolist()])
                copy = np.repeat(np.arange(len(begin)), parts)
                part = np.arange(len(copy)) - np.repeat(np.cumsum(parts) - parts, parts)
                visited = pa.ListArray.from_arrays(pa.array(np.append(begin, len(who)).astype(np.int32)), pa.array(cells.astype(np.int32)))
                lies = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32)), pa.array(own[1].astype(np.int32)))
                home = np.array([i % splits.get(r, 1) for i, r in zip(ids.tolist(), own[0].tolist())])
                everyone = np.concatenate([np.arange(len(ids)), visitor[copy]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([own[0], grid_row[copy]]).astype(np.int32)),
                        pa.array(np.concatenate([home, part]).astype(np.int32)),
                        pa.array(np.arange(len(everyone)) >= len(ids)),
                        batch.column(0).take(pa.array(everyone)),
                        batch.column(1).take(pa.array(everyone)),
                        vectors.take(pa.array(everyone)),
                        pa.concat_arrays([lies, visited.take(pa.array(copy))]),
                    ],
                    ["row", "part", "visits", "id", "weight", "vector", "cells"],
                )

    return vectors.select("id", "weight", "vector").mapInArrow(run, schema)


class GridRow:
    """The members of one part of a grid row, by cell; compares visitors with them."""

    def __init__(self, cosine: float):
        self.cosine, self.held, self.ready = cosine, [], False

    def prepare(self) -> None:
        ids, weights, points, cells = (np.concatenate(c) for c in zip(*self.held)) if self.held else (np.zeros(0, int),) * 4
        order = np.argsort(cells, kind="stable")
        self.ids, self.weights, self.points, self.cells = ids[order], weights[order], points[order], cells[order]
        self.group, self.ready = np.arange(len(ids)), True

    def visit(self, ids: np.ndarray, weights: np.ndarray, points: np.ndarray, cells: pa.ListArray) -> tuple[list, list]:
        """(rows (id, linked weight), edges between ids): each pair is found by its smaller id only.

        Of the links only those are edges that join what did not hang together in this part before.
        """
        who, where = np.repeat(np.arange(len(ids)), np.diff(cells.offsets.to_numpy())), cells.flatten().to_numpy()
        counts, edges, received = [], [], np.zeros(len(self.ids), np.int64)
        for cell in np.unique(where):
            a, b = np.searchsorted(self.cells, [cell, cell + 1])
            if a == b:
                continue
            visitors = who[where == cell]
            for start in range(0, len(visitors), 256):
                some = visitors[start : start + 256]
                linked = (points[some] @ self.points[a:b].T >= self.cosine) & (self.ids[a:b] > ids[some][:, None])
                received[a:b] += weights[some] @ linked
                for i in np.flatnonzero(linked.any(1)):
                    found = np.flatnonzero(linked[i]) + a
                    counts.append((int(ids[some[i]]), int(self.weights[found].sum())))
                    first, *others = np.unique(self.group[found]).tolist()
                    edges.append((int(ids[some[i]]), int(self.ids[first])))
                    for other in others:
                        edges.append((int(self.ids[other]), int(self.ids[first])))
                        self.group[self.group == other] = first
        counts += [(int(self.ids[m]), int(received[m])) for m in np.flatnonzero(received)]
        return counts, edges


def find_links(placed: DataFrame, cosine: float) -> DataFrame:
    """(u, v, n): v null: ``n`` vectors link with u; else an edge."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, row = None, GridRow(cosine)
        for batch in batches:
            keys = batch.column(0).to_numpy().astype(np.int64) << 32 | batch.column(1).to_numpy() << 1 | batch.column(2).to_numpy(zero_copy_only=False)
            begin = np.flatnonzero(np.diff(keys, prepend=-1))
            counts, edges = [], []
            for a, b in zip(begin, np.append(begin[1:], len(keys))):
                part = batch.slice(a, b - a)
                ids, weights = part.column(3).to_numpy(), part.column(4).to_numpy()
                points = unit(part.column(5).flatten().to_numpy().astype(np.float64).reshape(len(ids), -1))
                if keys[a] >> 1 != current:
                    current, row = keys[a] >> 1, GridRow(cosine)
                if not keys[a] & 1:
                    row.held.append((ids, weights, points, part.column(6).flatten().to_numpy()))
                    continue
                if not row.ready:
                    row.prepare()
                if len(row.ids):
                    cells = pa.concat_arrays([part.column(6)])
                    cells = pa.ListArray.from_arrays(pa.array(cells.offsets.to_numpy() - cells.offsets[0].as_py()), cells.flatten())
                    more = row.visit(ids, weights, points, cells)
                    counts += more[0]
                    edges += more[1]
            columns = [[c[0] for c in counts + edges], [None] * len(counts) + [e[1] for e in edges], [c[1] for c in counts] + [0] * len(edges)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["u", "v", "n"])

    dealt = placed.repartition("row", "part").sortWithinPartitions("row", "part", "visits")
    return dealt.mapInArrow(run, "u long, v long, n long")


def link_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding).

    Two vectors link when their cosine is ``cosine`` or more. ``recall`` is the share of links just at that
    threshold that the visited cells hold; closer ones are found more surely. Equal vectors are compared as
    one and count as often as they occur. Null, empty and zero vectors and such with null or non-finite
    components link with nothing, and no others than those of their own length. Other columns are ignored.
    """
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>" if single else "array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    size = F.when(usable, F.size("vector")).otherwise(0)
    lengths = sorted(r["length"] for r in rows.select(size.alias("length")).distinct().collect())
    linked = [link_equally_long(rows.where(size == length), length, cosine, recall) for length in lengths if length]
    alone = rows.where(size == 0).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    return reduce(DataFrame.unionByName, linked, alone)


def link_equally_long(rows: DataFrame, length: int, cosine: float, recall: float) -> DataFrame:
    """``link_vectors`` for ``rows`` (vec_id, vector) of one ``length``, all finite and none zero."""
    if length == 1:  # halves of a vector need a component each
        rows = rows.withColumn("vector", F.concat("vector", F.transform("vector", lambda x: x * 0)))
    distinct = stored(rows.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")))
    total = distinct.count()
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE / total))
    sample = distinct.where(drawn).select("id", "vector").limit(2 * SAMPLE).toArrow().sort_by("id") if total > 1000 else distinct.select("id", "vector").toArrow().sort_by("id")
    points = unit(sample["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(sample), -1))
    size = int(min(max(2, np.sqrt(total / CELL)), CODES, len(points)))
    half = points.shape[1] // 2
    codebooks = [fit_codebook(points[:, :half], size), fit_codebook(points[:, half:], size)]
    count = max(LEAST_CELLS, cells_to_visit(points, codebooks, cosine, recall))
    members = np.bincount(distances(points[:, :half], codebooks[0]).argmin(1), minlength=size) * total / len(points)
    splits = {row: int(np.ceil(n / HELD)) for row, n in enumerate(members) if n > HELD}
    found = stored(find_links(place(distinct, codebooks, count, splits), cosine))

    linked = found.where("v IS NULL").groupBy(F.col("u").alias("id")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("v IS NOT NULL").select("u", "v"))
    first = distinct.join(linked, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    first = stored(first.select(F.col("vector").alias("same"), "id", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n"), F.coalesce("component_id", "id").alias("component")))
    joined = rows.join(first, F.col("vector") == F.col("same"), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return link_vectors(read_table(spark, root, "embeddings"))
