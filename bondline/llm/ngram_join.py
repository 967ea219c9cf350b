"""Exact n-gram Jaccard join with prefix trees.

A document is the set of its n-grams in one global order, that of their hashes. The order is cut into
segments; two sets as similar as asked differ in fewer n-grams than there are segments, so they share the
whole path of at least one, and only documents that share a path can link. Large sets are cut into a fixed
number of segments and compared by how each path begins, which fails a pair once in 10**12 at most, as
rarely as hashes of different n-grams are equal. Documents that hang together are
joined in a trie: sets that begin alike share the overlap counted so far, and a branch is left when the
lengths that remain cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from bondline.llm.components import connected_components
from bondline.llm.tables import read_table, stored
from bondline.llm.words import LOWER, Words, byte_hashes, find_words, mixed, span_hashes, windows

#: Sizes are classed by powers of this.
GROWTH = 1.5
#: Large sets: n-grams at the beginning of each segment that make its path, and the chance to miss a pair.
BEGINNING = 6
MISSED = 1e-12
SKETCH = 64
#: Members of a candidate group that are compared in one task; larger groups are compared in pairs of blocks.
GROUP = 2000
#: The most bits that mark texts to be compared, 16 MB.
MARKS = 1 << 27
#: The most widespread n-grams of a group, which are counted as bits.
BITS = 1 << 14


def ngram_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(n-grams of all texts, sorted and distinct within each; where each text's begin, and the end)."""
    hashes = byte_hashes(LOWER[words.data], words.starts, words.ends)
    at = windows(words.first, width)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    starts, ends = words.first[:-1][short], words.first[1:][short]
    grams = np.concatenate([span_hashes(hashes, at, at + width), span_hashes(hashes, starts, ends)])
    owner = np.concatenate([np.searchsorted(words.first, at, "right") - 1, short])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[new], owner[new]
    return grams, np.searchsorted(owner, np.arange(len(counts) + 1))


def size_class(sizes: np.ndarray) -> np.ndarray:
    return np.ceil(np.log(np.maximum(sizes, 1)) / np.log(GROWTH) - 1e-9).astype(np.int64)


def allowed(classes: np.ndarray, share: float) -> np.ndarray:
    """N-grams in which two sets of at most the class's size can differ and still link."""
    return np.floor(2 * np.floor(GROWTH ** classes.astype(float) + 1e-6) * (1 - share) / (1 + share) + 1e-9).astype(np.int64)


def segments_of(classes: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """(n-grams that can differ, segments) for each size class.

    There are as many segments as leave one that doesn't differ, and besides as many as are likely to be
    empty in the smallest set that is cut for the class.
    """
    differ = allowed(classes, share)
    least, segments = np.maximum(share * GROWTH ** (classes - 1.0), 1), differ + 1.0
    for _ in range(6):
        empty = segments * np.exp(-least / segments)
        segments = differ + 2 + empty + 2 * np.sqrt(empty)
    return differ, np.where(differ > 0, np.ceil(segments), 1).astype(np.int64)


def large_class(share: float) -> tuple[int, int]:
    """(the first size class whose sets count as large, segments of all large sets)."""
    segments = int(np.ceil(np.log(MISSED) / np.log1p(-(share**BEGINNING))))
    return int(np.argmax(segments_of(np.arange(60), share)[1] > segments)), segments


def segment_paths(grams: np.ndarray, first: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash of a full segment's path) for all texts, such that texts that can link share one.

    A set is cut for its own size class and for that of the largest set it can link with. At most the
    ``allowed`` number of segments differ. A text with more full segments than that shares a full one; the
    others are cut again in other orders, and in the end take the empty path too. Large sets are one class.
    """
    sizes, (large, large_segments) = np.diff(first), large_class(share)
    own, most = (np.minimum(size_class(n), large) for n in (sizes, np.floor(sizes / share + 1e-9)))
    texts = np.concatenate([np.flatnonzero(sizes), np.flatnonzero((sizes > 0) & (most != own))])
    classes = np.concatenate([own[sizes > 0], most[(sizes > 0) & (most != own)]])
    found = []
    for attempt in range(4):
        differ, segments = segments_of(classes, share)
        differ, segments = np.where(classes < large, differ, -1), np.where(classes < large, segments, large_segments)
        lengths = sizes[texts]
        owner = np.repeat(np.arange(len(texts)), lengths)
        items = grams[np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(first[texts], lengths)]
        place = mixed(items + np.uint64(attempt)) if attempt else items
        segment = ((place >> np.uint64(32)) * segments[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        if attempt:
            order = np.lexsort((segment, owner))
            owner, segment, items = owner[order], segment[order], items[order]
        begin = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(segment, prepend=-1))
        codes = mixed(items ^ np.uint64(0x5851F42D4C957F2D))
        rank = np.arange(len(items)) - np.repeat(begin, np.diff(np.append(begin, len(items))))
        codes[(rank >= BEGINNING) & (classes[owner] == large)] = 0
        path = np.add.reduceat(codes, begin) if len(begin) else np.zeros(0, np.uint64)
        tag = (classes[owner[begin]] * 4 + attempt).astype(np.uint64) << np.uint64(40) | segment[begin].astype(np.uint64)
        found.append((texts[owner[begin]], mixed(path ^ mixed(tag + np.uint64(1)))))
        sparse = np.bincount(owner[begin], minlength=len(texts)) <= differ
        texts, classes = texts[sparse], classes[sparse]
        if not len(texts):
            break
    found.append((texts, mixed(classes.astype(np.uint64) + np.uint64(1 << 60))))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, sketch): the size of each text's set, a 128-bit hash and a sketch of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in find_words(batch.column(1)):
                grams, first = ngram_sets(words, width)
                sizes, keys = set_keys(grams, first)
                sketch = pa.array([row.tobytes() for row in sketches(grams, first).reshape(-1, SKETCH)], pa.binary())
                columns = [batch.column(0)[words.rows], pa.array(sizes), *(pa.array(k, mask=sizes == 0) for k in keys), sketch]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, sketch binary")


def sketches(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many n-grams of each set fall into each of ``SKETCH`` classes, up to 255."""
    texts = len(first) - 1
    place = np.repeat(np.arange(texts), np.diff(first)) * SKETCH + (grams % np.uint64(SKETCH)).astype(np.int64)
    return np.minimum(np.bincount(place, minlength=texts * SKETCH), 255).astype(np.uint8)


def set_keys(grams: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """(sizes, two 64-bit hashes) of the sets."""
    keys = []
    for salt in (1, 2):
        sums = np.zeros(len(grams) + 1, np.uint64)
        np.cumsum(mixed(grams + np.uint64(salt)), out=sums[1:])
        keys.append(mixed(sums[first[1:]] - sums[first[:-1]]).view(np.int64))
    return np.diff(first), keys


def shared_paths(docs: DataFrame, width: int, share: float) -> DataFrame:
    """(doc_id, path): the segments' paths of each text; in a task only the first of equal sets has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            for words in find_words(batch.column(1)):
                grams, first = ngram_sets(words, width)
                sizes, keys = set_keys(grams, first)
                fresh = np.zeros(len(sizes), bool)
                for i, key in enumerate(zip(keys[0].tolist(), keys[1].tolist())):
                    if sizes[i] and key not in seen:
                        seen.add(key)
                        fresh[i] = True
                kept = np.repeat(fresh, sizes)
                edges = np.concatenate([[0], np.cumsum(np.where(fresh, sizes, 0))])
                owner, path = segment_paths(grams[kept], edges, share)
                ids = batch.column(0)[words.rows].take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([ids, pa.array(path.view(np.int64))], ["doc_id", "path"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, path long")


def within_reach(sizes: np.ndarray, sketch: np.ndarray, share: float, group: np.ndarray) -> list[tuple[int, int]]:
    """Edges that join all sets whose pairs may link, where those of one ``group`` are joined already.

    Two sets differ in no fewer n-grams than their sketches. ``group`` names the first set of each group.
    Groups are tried by their first set, and only those it doesn't join by their others.
    """
    edges, places = [], np.arange(len(sizes))

    def join(i: int, others: np.ndarray) -> None:
        apart = np.abs(sketch[others] - sketch[i]).sum(1)
        for near in np.unique(group[others[apart <= (sizes[others] + sizes[i]) * (1 - share) / (1 + share) + 1e-9]]).tolist():
            edges.append((i, near))
            low, high = sorted((near, int(group[i])))
            group[group == high] = low

    for i in range(1, len(sizes)):
        join(i, np.flatnonzero((group[:i] == places[:i]) & (group[:i] != group[i])))
        join(i, np.flatnonzero(group[:i] != group[i]))
    return edges


def candidates(sharing: DataFrame, share: float) -> DataFrame:
    """Edges (u, v) that hold together all pairs of each path of ``sharing`` which can still link.

    ``sharing`` has (path, doc_id, n_shingles, sketch). Rows come sorted by path and are read as a stream;
    a task remembers which documents it has joined, so that copies are compared for one path, not for all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, joined = None, {}

        def root(node: int) -> int:
            while (above := joined.get(node, node)) != node:
                joined[node] = node = joined.get(above, above)
            return node

        def edges(table: pa.Table, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
            ids, sizes = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
            sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH).astype(np.int16)
            u, v = [], []
            if len(joined) > 1_000_000:
                joined.clear()
            for a, b in zip(begin.tolist(), end.tolist()):
                roots = [root(node) for node in ids[a:b].tolist()]
                if len(set(roots)) > 1:
                    _, one, group = np.unique(roots, return_index=True, return_inverse=True)
                    for i, j in within_reach(sizes[a:b], sketch[a:b], share, one[group]):
                        u.append(ids[a + i])
                        v.append(ids[a + j])
                        joined[root(int(u[-1]))] = root(int(v[-1]))
            return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([left, table]) if left is not None else table
            path = table["path"].to_numpy()
            begin = np.flatnonzero(np.append(True, path[1:] != path[:-1])[: len(path)])
            if len(begin):
                left = table.slice(begin[-1])
                yield edges(table, begin[:-1], begin[1:])
        if left is not None:
            yield edges(left, np.array([0]), np.array([len(left)]))

    dealt = sharing.repartition("path").sortWithinPartitions("path", "doc_id")
    return dealt.select("path", "doc_id", "n_shingles", "sketch").mapInArrow(run, "u long, v long")


class Trie:
    """Sets of weighted items in one order; finds which of them link with another.

    A branch with one set below it isn't unfolded: the set stands in its place and is compared as a whole.
    """

    def __init__(self, weights: list[int], percent: int):
        self.weights, self.percent = weights, percent
        self.sets: list[tuple] = []  # items, size, the most widespread n-grams as bits, other n-grams that may be shared
        self.parent: list[int] = []
        self.root = self.node()

    @staticmethod
    def node() -> list:
        """Children, smallest and largest set below, one set of each component below, sets that end here."""
        return [{}, 1 << 60, 0, [], []]

    def find(self, node: int) -> int:
        while self.parent[node] != node:
            self.parent[node] = node = self.parent[self.parent[node]]
        return node

    def add(self, items: list[int], size: int, bits: int, others: int, probe: bool, keep: bool) -> None:
        """Links the next set with those in the trie if ``probe``, and puts it in if ``keep``."""
        me = len(self.parent)
        self.parent.append(me)
        self.sets.append((items, size, bits, others))
        if probe:
            self.link(me)
        if keep:
            self.put(self.root, me, 0)

    def put(self, node: list, me: int, depth: int) -> None:
        items, size, *_ = self.sets[me]
        while True:
            node[1], node[2] = min(node[1], size), max(node[2], size)
            if not self.all_joined(node, me):
                node[3].append(me)
            if depth == len(items):
                node[4].append(me)
                return
            child = node[0].setdefault(items[depth], me)
            if child is me:
                return
            depth += 1
            if isinstance(child, int):
                node[0][items[depth - 1]] = below = self.node()
                self.put(below, child, depth)
                child = below
            node = child

    def all_joined(self, node: list, me: int) -> bool:
        """Whether all sets below ``node`` hang together with ``me``; components that have met are merged."""
        parts = node[3]
        while len(parts) > 1 and self.find(parts[-1]) == self.find(parts[0]):
            parts.pop()
        return len(parts) == 1 and self.find(parts[0]) == self.find(me)

    def compare(self, me: int, other: int) -> None:
        (items, size, bits, rest), (with_items, length, with_bits, with_rest) = self.sets[me], self.sets[other]
        shared, total, least = (bits & with_bits).bit_count(), 100 + self.percent, self.percent * (size + length)
        if total * (shared + min(rest, with_rest)) >= least and self.find(me) != self.find(other):
            if rest and with_rest:
                shared = sum(self.weights[item] for item in set(items).intersection(with_items))
            if total * shared >= least:
                self.parent[self.find(other)] = self.find(me)

    def link(self, me: int) -> None:
        items, size, *_ = self.sets[me]
        percent, total, weights, own = self.percent, 100 + self.percent, self.weights, set(items)
        stack = [(self.root, 0, True)]
        while stack:
            node, missed, held = stack.pop()
            children, smallest, largest, _, ending = node
            # at most size items are shared, and what the other set has alone is never shared
            if self.all_joined(node, me) or 100 * largest < percent * size + total * missed or total * size < percent * (size + smallest):
                continue
            if held:
                # shared items first: once linked, the component's other sets are left out
                stack.append((node, missed, False))
                for other in ending:
                    self.compare(me, other)
            for item, child in children.items():
                if (item in own) == held:
                    if isinstance(child, int):
                        self.compare(me, child)
                    else:
                        stack.append((child, missed if held else missed + weights[item], True))


def link_group(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the index of one it hangs together with, by links between ``left`` and ``right`` sets.

    N-grams that lie in the same sets become one item with their number as weight; the most widespread
    come first, so that similar sets share long beginnings.
    """
    grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    begin = np.flatnonzero(np.diff(grams, prepend=grams[:1] ^ np.uint64(1)))
    marks = mixed(np.arange(1, len(sets) + 1, dtype=np.uint64))
    where_found = np.add.reduceat(marks[owner], begin)
    spread = np.diff(np.append(begin, len(grams)))
    _, one, item, weight = np.unique(where_found, return_index=True, return_inverse=True, return_counts=True)
    ranks = np.empty(len(one), np.int64)
    ranks[np.argsort(-spread[one], kind="stable")] = np.arange(len(one))
    weights = np.empty(len(one), np.int64)
    weights[ranks] = weight
    pairs = np.unique(owner.astype(np.int64) * len(one) + np.repeat(ranks[item], spread))
    edges = np.searchsorted(pairs, np.arange(len(sets) + 1) * len(one))
    place = np.empty(len(spread), np.int64)
    place[np.argsort(-spread, kind="stable")] = np.arange(len(spread))
    place, common = np.repeat(place, spread), np.repeat(spread > 1, spread)
    rest = np.bincount(owner[common & (place >= BITS)], minlength=len(sets)).tolist()
    common &= place < BITS
    by_set = np.argsort(owner[common], kind="stable")
    place, ends = place[common][by_set], np.cumsum(np.bincount(owner[common], minlength=len(sets)))
    trie = Trie(weights.tolist(), percent)
    crossing = not (left & right).any()
    named = np.argsort(~left, kind="stable") if crossing else np.arange(len(sets))
    for i in named.tolist():
        held = np.zeros(BITS, bool)
        held[place[ends[i - 1] if i else 0 : ends[i]]] = True
        bits = int.from_bytes(np.packbits(held, bitorder="little").tobytes(), "little")
        items = (pairs[edges[i] : edges[i + 1]] % len(one)).tolist()
        trie.add(items, len(sets[i]), bits, rest[i], not crossing or right[i], not crossing or left[i])
    roots = np.empty(len(sets), np.int64)
    roots[named] = [named[trie.find(i)] for i in range(len(sets))]
    return roots


def join_groups(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (u, v) among the texts of each group; ``members`` has cluster, blocks, block, doc_id and text."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in find_words(batch.column("text")):
                grams, first = ngram_sets(words, width)
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(grams.view(np.int64)))
                columns = [batch.column(n)[words.rows] for n in ("cluster", "blocks", "block", "doc_id")]
                yield pa.RecordBatch.from_arrays([*columns, lists], ["cluster", "blocks", "block", "doc_id", "grams"])

    def links(table: pa.Table) -> pa.Table:
        ids, block = table["doc_id"].to_numpy(), table["block"].to_numpy()
        order = np.argsort(ids)
        ids, block = ids[order], block[order]
        lists = table["grams"].combine_chunks()
        values, edges = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
        one, other = table["one"][0].as_py(), table["other"][0].as_py()
        roots = link_group([values[edges[i] : edges[i + 1]] for i in order], block == one, block == other, percent)
        return pa.table({"u": ids, "v": ids[roots]}).filter(pa.array(roots != np.arange(len(ids))))

    sets = members.select("cluster", "blocks", "block", "doc_id", "text").mapInArrow(sets_of, "cluster long, blocks int, block int, doc_id long, grams array<long>")
    paired = sets.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.select("cluster", "block", "doc_id", "grams", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"))
    return paired.groupBy("cluster", "one", "other").applyInArrow(links, "u long, v long")


def only_near(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without nearly all rows whose ``doc_id`` is not in ``ids``, dropped where they are read.

    Ids are marked by their hashes in bitmaps of 16 bits an id, ``MARKS`` at most, which every task gets. A
    join with ``ids`` then moves few other texts.
    """
    marks = min(MARKS, max(1 << 15, 1 << (16 * ids.count()).bit_length()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(marks))
    number, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = ids.select(number.alias("_number"), bit.alias("_bit")).groupBy("_number").agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.pmod(F.floor(byte / F.pow(F.lit(2), bit % 8)), F.lit(2)) == 1
    return docs.join(F.broadcast(bitmaps), number == F.col("_number")).where(marked).select(*docs.columns)


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): the groups that links make of ``docs`` (doc_id, text).

    Two documents link when ``percent`` or more of all their distinct ``width``-word n-grams are common to
    both. Fewer words make one n-gram; null and empty texts have none and link with nothing. Letters A-Z
    count as lower case. ``component_id`` is the smallest id of the group. Rows with the same id count as
    one document in links. Other columns are ignored.
    """
    rows = stored(fingerprints(docs, width))
    first = stored(rows.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    copies = rows.join(first.where("n > 1"), ["set_a", "set_b"]).where("doc_id <> first").select(F.col("doc_id").alias("u"), F.col("first").alias("v"))

    paths = shared_paths(docs, width, percent / 100)
    by_path = W.partitionBy("path").orderBy("doc_id")
    beside = paths.select("path", "doc_id", F.lag("doc_id").over(by_path).alias("before"), F.lead("doc_id").over(by_path).alias("after"))
    sharing = beside.where("before IS NOT NULL OR after IS NOT NULL").select("path", "doc_id")
    sharing = sharing.join(rows.select("doc_id", "n_shingles", "sketch"), "doc_id")
    copies = stored(copies)
    near = connected_components(candidates(sharing, percent / 100).unionByName(copies))
    # of equal sets, the first stands for all
    near = near.unionByName(near.select(F.col("component_id").alias("node"), "component_id").distinct())
    clusters = stored(near.join(first.select(F.col("first").alias("node")), "node"))
    sizes = clusters.groupBy("component_id").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / GROUP).cast("int")
    members = clusters.join(sizes, "component_id").select(
        F.col("node").alias("doc_id"), F.col("component_id").alias("cluster"), blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block")
    )
    texts = only_near(docs.select("doc_id", "text"), members.select("doc_id"))
    links = join_groups(texts.join(members, "doc_id"), width, percent)
    found = connected_components(links.unionByName(copies))
    return rows.join(found, F.col("doc_id") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word n-grams."""
    return similar_documents(read_table(spark, root, "documents"), width=4, percent=85)
