"""The conversation trie against brute force.  All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from cinelake.llm import conversation_trie
from cinelake.llm.double_array import DoubleArray


def expected(conversations):
    """All nodes of {conv_id: [(role, text)]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    found = set()
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        parents = {x[:-1] for x in members if x}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        found.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(x) == len(node) + 1 for x in below),
            sum(x not in parents for x in below), sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x),
            hashlib.sha256(ends.encode()).hexdigest()))
    return found


def run(spark, conversations, more=()):
    rows = [(conv, i or None, role or None, text or None, "x") for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in [*conversations, *more]], "conv_id long")
    rows = [tuple(r) for r in conversation_trie.prefix_nodes(turns, ids).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(3)
    texts = ["ok", "", "why?", "Grüße", "tell me more", "no"]
    made = {i: [(("user", "assistant")[j % 2], rng.choice(texts[:1 + j % 6])) for j in range(rng.randint(0, 7))] for i in range(250)}
    made |= {i: [("user", "same"), ("assistant", "same")] for i in range(4000, 4300)}  # a large group of copies, over two slices of ids
    made |= {i: [("system", "long rule"), ("user", str(i % 90)), ("assistant", "ok")] for i in range(9000, 9200)}
    made[77] = [("user", "ok")] * 150
    made[78] = [("user", "ok")] * 149 + [("", "")]
    return made


@pytest.mark.parametrize("turns_a_shard", [500_000, 300, 7])
def test_nodes_match_brute_force(spark, monkeypatch, conversations, turns_a_shard):
    monkeypatch.setattr(conversation_trie, "TURNS_A_SHARD", turns_a_shard)
    assert run(spark, conversations) == expected(conversations)


def test_few_conversations(spark):
    assert run(spark, {}) == set()
    assert run(spark, {}, [5, 3]) == expected({5: [], 3: []})
    assert run(spark, {None: [("user", "lost")], 4: [("user", "a")]}) == expected({4: [("user", "a")]})


def test_double_array_finds_its_sequences_only():
    rng = np.random.default_rng(2)
    rows = [tuple(rng.integers(0, 60, rng.integers(0, 6))) for _ in range(3000)]
    flat = lambda x: (np.array([c for r in x for c in r], np.int64), np.array([len(r) for r in x]))
    trie = DoubleArray(*flat(rows))
    nodes = {r[:i] for r in rows for i in range(len(r) + 1)}
    assert sum(map(len, trie.levels)) == len(nodes) == (trie.check >= 0).sum()
    asked = rows[:500] + [tuple(rng.integers(0, 90, 5)) for _ in range(500)]
    reached = np.zeros(len(asked), int)
    for i, (found, _) in enumerate(trie.walk(*flat(asked)), 1):
        reached[found] = i
    assert reached.tolist() == [max(i for i in range(len(r) + 1) if r[:i] in nodes) for r in asked]
