"""Texts a few edits apart, suggestions for award titles, and table keys, against brute force."""

from __future__ import annotations

import itertools
import os
import random

import duckdb

from cinelake.operators import keys
from cinelake.operators.fuzzy import near_texts
from cinelake.operators.keys import minimal_keys
from cinelake.plans import market, profile
from cinelake.sources.lake import Lake
from tests.oracle import spark_rows


def edits(a: str, b: str) -> int:
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def nearest(wanted, known, chars_per_edit=5):
    found = set()
    for text in set(wanted) - {None}:
        apart = {k: edits(text, k) for k in set(known) - {None}}
        least = min(apart.values(), default=0)
        if least * chars_per_edit <= len(text):
            found |= {(text, k, n) for k, n in apart.items() if n == least}
    return found


def test_near_texts_match_brute_force(spark):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcé ") for _ in range(n))
    known = [text(rng.randint(0, 24)) for _ in range(150)] + ["", None, "映画の夜"]
    wanted = ["", None, "映画の", "映画の夜", "xyzxyzxyz"]
    for title in known[:120]:
        chars = list(title)
        for _ in range(rng.randint(0, 5)):
            at = rng.randint(0, len(chars))
            chars[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "é"])
        wanted.append("".join(chars))
    frame = lambda rows: spark.createDataFrame([(t,) for t in rows], "text string")
    for chars_per_edit in (5, 3):
        got = spark_rows(near_texts(frame(wanted), frame(known), chars_per_edit))
        assert len(got) == len(set(got)) and set(got) == nearest(wanted, known, chars_per_edit)


def test_suggested_films_are_the_nearest(spark, small_lake):
    films = {}
    for film, title in spark_rows(market.film_titles(Lake(spark, small_lake))):
        films.setdefault(title, set()).add(film)
    missed = spark_rows(market.award_film_links(spark, small_lake).where("n_candidates = 0").select(
        "year_film", "title", market.comparable_title("title")))
    near = nearest([k for _, _, k in missed], films)
    want = {(year, title, film, n) for year, title, k in missed for a, b, n in near if a == k for film in films[b]}
    got = spark_rows(market.award_title_suggestions(spark, small_lake))
    assert len(got) == len(want) > 0 and set(got) == want


def brute_keys(names, rows):
    rows, keys = set(rows), []
    for size in range(len(names) + 1):
        for columns in itertools.combinations(range(len(names)), size):
            if not any(set(k) <= set(columns) for k in keys) and len({tuple(r[i] for i in columns) for r in rows}) == len(rows):
                keys.append(columns)
    return sorted([names[i] for i in k] for k in keys)


def test_keys_match_brute_force(spark):
    rng = random.Random(4)
    names = ["a", "b", "c", "d", "e.f"]
    for n in (0, 1, 2, 12, 60):
        rows = [tuple(rng.choice([None, "", "x", "y", "z"][:2 + i]) for i in range(5)) for _ in range(n)]
        df = spark.createDataFrame(rows + rows[:3], ", ".join(f"`{x}` string" for x in names))
        assert sorted(minimal_keys(df)) == brute_keys(names, rows)


def test_rows_told_apart_by_shared_columns_are_left_out(spark, monkeypatch):
    """Every key holds a and b, which leave two pairs of rows open: sets of more columns look at no other rows."""
    looked_at = []
    find = keys._clashes
    monkeypatch.setattr(keys, "_clashes", lambda rows, names, sets: looked_at.append((sets, rows.count())) or find(rows, names, sets))
    rows = [(i // 20, i % 20, 0, 0, 0) for i in range(400)] + [(0, 0, 1, 1, 0), (1, 0, 1, 0, 1)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e int")
    assert minimal_keys(df) == [["a", "b", "c"], ["a", "b", "d", "e"]]
    assert max(n for sets, n in looked_at if all(len(s) > 2 for s in sets)) == 4


def test_equal_values_of_other_kinds(spark):
    nan = float("nan")
    rows = [(1, 0.0, None), (2, -0.0, None), (3, nan, []), (4, nan, [None])]
    df = spark.createDataFrame(rows, "id int, x double, a array<string>")
    assert minimal_keys(df) == [["id"]]
    assert minimal_keys(df.drop("id")) == [["a"]]


def test_keys_of_the_lake(spark, small_lake):
    got = {}
    for table, key in spark_rows(profile.table_keys(spark, small_lake)):
        got.setdefault(table, []).append(list(key))
    assert len(got) == 8
    for table in ("providers", "listing_raw", "award_nominations", "provider_prices"):
        rows = duckdb.sql(f"SELECT * FROM '{os.path.join(small_lake, table)}.parquet'")
        assert sorted(got[table]) == brute_keys(rows.columns, rows.fetchall())
