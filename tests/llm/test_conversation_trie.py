import hashlib
import random
from collections import defaultdict

import pytest

from bondline.llm import conversation_trie as trie


def by_brute_force(conversations):
    """The rows of the trie of {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
        ends[tuple(turns)].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        children = sum(len(n) == len(node) + 1 for n in below)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), children, leaves, saved, digest))
    return rows


def made_conversations():
    """Made-up talk: few texts, so that openings are shared; a long chain, branches along it, and copies."""
    draw = random.Random(7)
    talk = {i: [(draw.choice("ua"), draw.choice(["", "hi", "ab", "no é"])) for _ in range(draw.randint(1, 6))] for i in range(-3, 90)}
    chain = [("u", f"step {i}") for i in range(25)]
    talk |= {200: chain} | {201 + i: chain[: 4 * i + 1] + [("a", "end")] for i in range(7)} | {300 + i: chain[:9] for i in range(40)}
    return talk


@pytest.mark.parametrize("chunk", [trie.CHUNK, 4])
def test_trie_equals_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(trie, "CHUNK", chunk)
    talk = made_conversations()
    rows = [(c, i if i else None, r or None, t or None, 1) for c, turns in talk.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "lost", 1)], "conv_id long, turn long, role string, text string, node int").repartition(5)
    silent = spark.createDataFrame([(-9,), (3,)], "conv_id long")
    found = [tuple(r) for r in trie.conversation_trie(turns, silent).collect()]
    assert len(found) == len(set(found)) and set(found) == by_brute_force(talk | {-9: []})


def test_repeated_and_no_turns(spark):
    # Made-up turns: two equal rows are two turns, and turns that share a number go by what they say.
    one, other = [(1, 0, "u", "a"), (1, 0, "u", "a"), (1, 0, "u", "b")], [(2, 0, "u", "b"), (2, 0, "u", "a"), (2, 0, "u", "a")]
    turns = spark.createDataFrame(one + other, "conv_id long, turn long, role string, text string")
    assert sorted((r.depth, r.n_convs) for r in trie.conversation_trie(turns).collect()) == [(0, 2), (1, 2), (2, 2), (3, 2)]
    assert trie.conversation_trie(turns.limit(0)).count() == 0
