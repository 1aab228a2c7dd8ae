"""Line deduplication against brute force."""

from __future__ import annotations

import hashlib
import os

import pytest

from cinelake.llm import line_dedup

BLANKS = " \t\n\v\f\r"


def fold(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))


def expected(rows, least=10):
    """Kept text, lines before and lines lost of each (doc_id, text)."""
    first = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(fold(line)) >= least:
                first[fold(line)] = min(doc, first.get(fold(line), doc))
    found = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or first.get(fold(x), doc) == doc]
        found.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return found


def run(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_lines string")
    got = line_dedup.drop_repeated_lines(docs).collect()
    return sorted(((r["doc_id"], r["text"] or "", r["n_lines"], r["n_dropped"]) for r in got), key=str)


def test_lines_match_brute_force(spark):
    shared = "A line that many share"
    rows = [
        (5, f"{shared}\nonly here, in five\n{shared}"), (3, f"own words of three\n  {shared.upper()} \t\nshort"),
        (9, f"{shared}\n{shared}\nshort\n\nÄrger im Büro\nlast one of nine"), (8, "ärger im büro\nÄrger im Büro\v"),
        (7, shared), (6, None), (4, ""), (2, "\n\n"), (None, shared), (7, f"another text of seven\n{shared}"),
        (10, "\n".join(f"row number {i % 700}" for i in range(3000))), (11, "\n".join(f"row number {i}" for i in range(650, 900))),
    ]
    rows += [(i, f"{shared}\nfooter of them all\n{i}") for i in range(100, 400)]
    assert run(spark, rows) == sorted(expected(rows), key=str)
    assert run(spark, [*rows[:3], rows[0]]) == sorted(expected([*rows[:3], rows[0]]), key=str)


def test_no_documents(spark):
    assert run(spark, []) == []


def test_documents_of_the_lake(spark, lake):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(os.path.join(lake, "documents.parquet")).collect()]
    want = {(doc, n, lost, hashlib.sha256(text.encode()).hexdigest()) for doc, text, n, lost in expected(rows)}
    assert {tuple(r) for r in line_dedup.document_lines(spark, lake).collect()} == want
    assert any(lost for _, _, lost, _ in want)


@pytest.mark.parametrize("lost,runs", [([], [(0, 4)]), ([0, 1], [(2, 2)]), ([1], [(0, 1), (2, 2)]), ([0, 1, 2, 3], [])])
def test_bitmap_runs(spark, lost, runs):
    row = spark.createDataFrame([(lost, 4)], "lost array<int>, n int").select(line_dedup._runs_between("lost", "n").alias("keep")).first()
    assert [tuple(r) for r in row["keep"]] == runs
