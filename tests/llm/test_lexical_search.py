"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

from cinelake.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, items, k):
    docs = [(doc, Counter(terms(text))) for doc, text in docs if doc is not None and terms(text)]
    n_docs, n_terms = len(docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in df}
    found = set()
    for item, wanted in asked.items():
        best = {}
        for doc, counts in docs:
            m = 50 + 50 * sum(counts.values()) * n_docs // n_terms
            score = sum(weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in wanted & counts.keys())
            best[doc] = max(score, best.get(doc, 0))
        ranked = sorted((-score, doc) for doc, score in best.items() if score)[:k]
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(ranked, 1)}
    return found


def run(spark, docs, items, k):
    docs = spark.createDataFrame([(*r, 1.5) for r in docs], "doc_id long, text string, score double").repartition(5)
    items = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, term int")
    return [tuple(r) for r in lexical_search.search(docs, items, k).collect()]


def corpus():
    rng = random.Random(7)
    words = ["".join(rng.choice("aeilnrstÄß") for _ in range(rng.randint(1, 5))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words[:rng.choice((20, 400))]) for _ in range(n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(300)]
    docs += [(i, docs[17][1]) for i in range(1000, 1300)]  # a large group of copies
    docs += [(5, text(30)), (5, text(30)), (None, text(20)), (2000, None), (2001, "word " * 600 + text(9000)), docs[3], docs[3]]
    items = [(i, text(rng.randint(1, 25))) for i in range(12)]
    items += [(20, docs[17][1]), (21, "none-of-these"), (22, None), (23, "word WORD"), (None, text(5)), (3, text(4)), items[0]]
    return docs, items


def test_ranking_matches_brute_force(spark):
    docs, items = corpus()
    for k in (1, 10):
        got = run(spark, docs, items, k)
        assert len(got) == len(set(got)) and set(got) == expected(docs, items, k)


def test_loose_bounds_lead_to_more_scoring(spark, monkeypatch):
    """Beyond 255 occurrences a bound tells little: long texts full of one word must all be scored."""
    docs, items = corpus()
    docs = docs[:200] + [(i, "zoo " * 300 + "of words " * (5 * i)) for i in range(400, 440)]
    items = [*items[:6], (30, "zoo"), (31, "zoo of")]
    monkeypatch.setattr(lexical_search, "ITEMS_A_PASS", 3)
    assert set(run(spark, docs, items, 1)) == expected(docs, items, 1)


def test_no_documents_or_items(spark):
    assert run(spark, [], [(1, "a")], 5) == run(spark, [(1, "a b")], [], 5) == []


def test_items_of_the_lake(spark, lake):
    docs, items = (spark.read.parquet(os.path.join(lake, f"{x}.parquet")).select(y, "text").collect() for x, y in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert {tuple(r) for r in lexical_search.benchmark_neighbours(spark, lake).collect()} == expected(docs, items, 50)
