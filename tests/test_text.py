"""Near-duplicate synopses against an all-pairs brute force."""

from __future__ import annotations

import re

from cinelake.operators.textsim import near_duplicate_pairs
from cinelake.plans import text
from tests.oracle import duckdb_rows, spark_rows


def _shingles(s):
    words = [w for w in re.split(r"\s+", s.lower()) if w]
    if len(words) < 3:
        return None
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def _true_pairs(texts, threshold=0.8):
    sets = {k: _shingles(t) for k, t in texts.items()}
    sets = {k: v for k, v in sets.items() if v}
    keys = sorted(sets)
    out = {}
    for i, a in enumerate(keys):
        sa = sets[a]
        for b in keys[i + 1:]:
            sb = sets[b]
            small, big = sorted((len(sa), len(sb)))
            if small < threshold * big:
                continue
            j = len(sa & sb) / len(sa | sb)
            if j >= threshold:
                out[(a, b)] = j
    return out


def test_near_duplicates_recall_and_precision(spark, lake):
    rows = duckdb_rows(lake, """
        SELECT id, arg_max(overview, length(overview)) FROM film_details
        WHERE overview IS NOT NULL GROUP BY id""")
    truth = _true_pairs(dict(rows))
    got = {(a, b): s for a, b, s in spark_rows(text.near_duplicate_overviews(spark, lake))}
    assert all(s >= 0.7 for s in got.values())
    found = [p for p in truth if p in got]
    assert len(found) >= 0.95 * len(truth)
    for p in found:
        assert abs(got[p] - truth[p]) < 1e-9


def test_copies_and_short_texts(spark):
    # Synopses made up for the test.
    base = "a quiet town hides a secret that three friends uncover one summer night"
    docs = spark.createDataFrame(
        [(1, base), (2, base.upper()), (3, base + " again"), (4, "too short"), (5, "entirely different words here now"),
         (6, "  " + base + "  ")],
        "id bigint, overview string",
    )
    got = {(a, b): round(s, 6) for a, b, s in spark_rows(near_duplicate_pairs(docs, "id", "overview"))}
    assert got[(1, 2)] == 1.0 and got[(1, 6)] == 1.0 and got[(2, 6)] == 1.0
    assert (1, 3) in got and got[(1, 3)] >= 0.8
    assert not any(4 in p or 5 in p for p in got)
