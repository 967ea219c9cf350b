"""Mixing, tokens, joins and repeats against brute force, on made-up and sample documents."""

import re
import zlib
from itertools import combinations

import numpy as np
import pandas as pd

from bondline.llm import mixing, near_vectors, ngram_join, pieces, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(docs):
    return {r.doc_id: WORD.findall(r.text or "") for r in docs.select("doc_id", "text").collect()}


def groups(ids, links):
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {i: find(i) for i in ids}


def test_mix_meets_targets(odd_documents):
    takes = mixing.document_takes(odd_documents).toPandas()
    sizes = {i: len(w) for i, w in words(odd_documents).items()}
    assert dict(zip(takes["doc_id"], takes["size"])) == sizes and (takes["taken"] <= 2 * takes["size"]).all()
    by_source = takes.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"))
    assert (by_source["target"] - by_source["taken"]).abs().max() <= 1
    assert abs(by_source["target"].sum() - 1.5 * sum(sizes.values())) < 1e-6
    mixed = mixing.mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == takes["taken"].sum()
    assert mixing.document_takes(odd_documents.limit(0)).count() == 0


def test_chunks_are_stored_before_a_shuffle(odd_documents, model_file, monkeypatch):
    plans, stored = [], pieces.stored
    monkeypatch.setattr(pieces, "stored", lambda df: plans.append(df._jdf.queryExecution().toString()) or stored(df))
    pieces.encode_documents(odd_documents, model_file, 5000)
    assert len(plans) == 1 and "MapInPandas" in plans[0] and "Exchange" not in plans[0]


def test_tokens_decode_to_the_documents(spark, odd_documents, model_file, tmp_path):
    odd_documents.write.parquet(str(tmp_path / "documents.parquet"))
    found = pieces.document_tokens(spark, str(tmp_path)).toPandas().sort_values(["doc_id", "chunk"])
    for row in odd_documents.collect():
        parts, text = found[found["doc_id"] == row.doc_id], " " + row.text if row.text else ""
        assert parts["decoded_chars"].sum() == len(text)
        start = 0
        for chars, checksum in zip(parts["decoded_chars"], parts["decoded_crc32"]):
            assert checksum == zlib.crc32(text[start : start + chars].encode())
            start += chars


def test_tokens_round_trip_in_chunks(odd_documents, model_file):
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    for size in (5000, pieces.CHUNK):
        tokens = pieces.stored(pieces.encode_documents(odd_documents, model_file, size))
        assert {r.doc_id: r.text for r in pieces.decode_documents(tokens, model_file).collect()} == texts
    with open(model_file, "rb") as file:
        model = pieces.Pieces(file.read())
    for text in ("aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "internationalisation日本語abababababab", "    x      y   "):
        chunks = [(text[max(0, i - 64) : i], text[i : i + 20], text[i + 20 : i + 84]) for i in range(0, len(text), 20)]
        found = pieces.resolve([model.transfer(*map(pieces.signs, c)) for c in chunks]) if len(chunks) > 1 else []
        seams = [20 * (k + 1) + (s if e else 0) for k, i in enumerate(found) for s, e in [model.across(pieces.signs(chunks[k + 1][0]), pieces.signs(chunks[k + 1][1] + chunks[k + 1][2]))[i]]]
        parts = [text[a:b] for a, b in zip([0, *seams], [*seams, len(text)])]
        assert sum(model.encode(parts), []) == model.encode([text])[0]


def test_ngram_groups(spark, sf001, odd_documents):
    for docs in (odd_documents, spark.read.parquet(f"{sf001}/documents.parquet")):
        sets = {}
        for i, w in words(docs).items():
            w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in w]
            sets[i] = {tuple(w[j : j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
        links = [(a, b) for a, b in combinations(sets, 2) if 100 * min(len(sets[a]), len(sets[b])) >= 85 * max(len(sets[a]), len(sets[b]), 1) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
        found = ngram_join.similar_documents(docs, 4, 85).collect()
        assert {r.doc_id: r.component_id for r in found} == groups(sets, links)
        assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_large_groups_are_compared_in_blocks():
    draw = np.random.default_rng(0)
    base = draw.integers(0, 1 << 60, 100).astype(np.uint64)
    sets = [np.sort(np.append(base[i % 3 : 90 + i % 3], draw.integers(0, 1 << 60, 3).astype(np.uint64))) for i in range(20)]
    one = np.arange(20) % 2 == 0
    assert len(set(ngram_join.link_group(sets, np.ones(20, bool), np.ones(20, bool), 80))) == 1
    assert len(set(ngram_join.link_group(sets, one, ~one, 80))) == 1


def test_trie_finds_every_link():
    draw = np.random.default_rng(0)
    for attempt in range(100):
        base = draw.integers(0, 1 << 60, 40).astype(np.uint64)
        sets = [np.delete(base, draw.choice(40, draw.integers(0, 12), replace=False)) for _ in range(12)]
        sets = [np.sort(np.append(s, draw.integers(0, 1 << 60, draw.integers(0, 4)).astype(np.uint64))) for s in sets]
        left = draw.random(12) < 0.5 if attempt % 2 else np.ones(12, bool)
        right = ~left if attempt % 2 else left
        links = [
            (a, b)
            for a, b in combinations(range(12), 2)
            if (left[a] & right[b] or left[b] & right[a]) and 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))
        ]
        assert groups(range(12), links) == groups(range(12), enumerate(ngram_join.link_group(sets, left, right, 80).tolist()))


def test_repeats(spark, sf001, odd_documents):
    for docs in (odd_documents, spark.read.parquet(f"{sf001}/documents.parquet")):
        seen, found = {}, {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
        for i, w in sorted(words(docs).items()):
            keep = [True] * len(w)
            for j in range(len(w) - 49):
                if seen.setdefault(tuple(w[j : j + 50]), i) < i:
                    keep[j : j + 50] = [False] * 50
            assert found[i].kept_text == " ".join(x for x, k in zip(w, keep) if k) and found[i].n_words == len(w)


def test_vectors(spark):
    draw = np.random.default_rng(1)
    points = near_vectors.unit(draw.standard_normal((600, 16)))
    points = np.concatenate([points, near_vectors.unit(points[:200] + 0.05 * draw.standard_normal((200, 16))), points[:50]]).astype(np.float32)
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0])]
    found = near_vectors.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).toPandas().set_index("vec_id").sort_index()
    exact = near_vectors.unit(points.astype(float))
    linked = exact @ exact.T >= 0.9
    counts = pd.Series(linked.sum(1) - 1)
    assert found["n_links"].sum() >= 0.97 * counts.sum() and (found["n_links"][: len(points)].values <= counts).all()
    assert (found.loc[900:, "n_links"] == 0).all() and (found.loc[900:, "component_id"] == found.loc[900:].index).all()
