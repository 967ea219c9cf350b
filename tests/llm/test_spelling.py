import random
from collections import Counter

import pytest

from bondline.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) == 1 and a[at:] == b[at + 1 :]


def by_brute_force(texts, letters=5, least=3, times=2):
    counts = Counter("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run) for t in texts if t for run in spelling.RUN.findall(t))
    counts = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    found, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if abs(len(w) - len(word)) < 2 and one_edit(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= times * n else None
        found[word] = [forms[word], None, n, len(near), counts[best] if forms[word] else None]
    for word in found:
        root = word
        while forms[root]:
            root = forms[root]
        found[word][1] = root
    return {(w, *rest) for w, rest in found.items()}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few letters, so that many words are near: anagrams, repeats, accents, odd lengths."""
    draw = random.Random(2)
    words = ["".join(draw.choices("abéÉz", k=draw.randint(1, 9))) for _ in range(900)]
    words += ["x" * i for i in range(4, 60)] * 3
    many = [" ".join(draw.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=300)) for _ in range(60)]
    return [*many, None, "", "Aaaaa-AAAAA ÀÀÀÀÀ1aaaaa", "w" * 200_000, *["w" * 199_999] * 3, *many[:5]]


@pytest.mark.parametrize("bucket, tile", [(spelling.BUCKET, spelling.TILE), (40, 30)])
def test_variants_equal_brute_force(spark, monkeypatch, texts, bucket, tile):
    monkeypatch.setattr(spelling, "BUCKET", bucket)
    monkeypatch.setattr(spelling, "TILE", tile)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string").repartition(4)
    found = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == by_brute_force(texts)


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    assert spelling.spelling_variants(docs).count() == 0 == spelling.spelling_variants(docs.limit(0)).count()
