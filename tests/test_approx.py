"""Sketch-based reports checked against exact brute-force answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinelake.operators.sketches import approx_distinct, bottom_k_samples, jaccard_from_samples
from cinelake.plans import approx
from tests.oracle import duckdb_rows, spark_rows

PAIRS = """
SELECT DISTINCT CAST(_c0 AS BIGINT) AS film_id, _c2 AS provider_id FROM listing_raw
WHERE regexp_full_match(_c0, '[0-9]+') AND TRY_CAST(_c0 AS BIGINT) <> 0 AND _c2 IS NOT NULL
"""


def test_distinct_films_exact_on_lake(spark, lake):
    got = dict(spark_rows(approx.approx_distinct_films_per_provider(spark, lake)))
    want = dict(duckdb_rows(lake, f"SELECT provider_id, count(*) FROM ({PAIRS}) GROUP BY ALL"))
    assert got == want


def test_distinct_within_two_percent_when_large(spark):
    df = spark.range(0, 300_000).select(
        F.when(F.col("id") < 250_000, F.lit("big")).otherwise(F.lit("small")).alias("k"),
        (F.col("id") % 240_000).alias("v"),
    )
    got = dict(spark_rows(approx_distinct(df, ["k"], "v")))
    assert abs(got["big"] - 240_000) <= 0.02 * 240_000
    assert got["small"] == 50_000


def test_overlap_close_to_exact_on_lake(spark, lake):
    got = {(a, b): j for a, b, j in spark_rows(approx.approx_provider_overlap(spark, lake))}
    want = duckdb_rows(lake, f"""
        WITH p AS ({PAIRS}), s AS (SELECT provider_id, count(*) n FROM p GROUP BY ALL),
        i AS (SELECT a.provider_id pa, b.provider_id pb, count(*) sh FROM p a JOIN p b
              ON a.film_id = b.film_id AND a.provider_id < b.provider_id GROUP BY ALL)
        SELECT pa, pb, sh / (sa.n + sb.n - sh) FROM i JOIN s sa ON sa.provider_id = pa
        JOIN s sb ON sb.provider_id = pb""")
    for a, b, j in want:
        if j >= 0.05:
            assert (a, b) in got
        if (a, b) in got:
            assert abs(got[(a, b)] - j) <= 0.03


def test_overlap_estimate_when_sets_exceed_sample(spark):
    a = spark.range(0, 60_000).select(F.lit("a").alias("k"), F.col("id").alias("v"))
    b = spark.range(30_000, 90_000).select(F.lit("b").alias("k"), F.col("id").alias("v"))
    c = spark.range(200_000, 200_010).select(F.lit("c").alias("k"), F.col("id").alias("v"))
    samples = bottom_k_samples(a.union(b).union(c), "k", "v", 4096)
    got = {(x, y): j for x, y, j in spark_rows(jaccard_from_samples(samples, 4096))}
    assert abs(got[("a", "b")] - 30_000 / 90_000) <= 0.03
    assert ("a", "c") not in got and ("b", "c") not in got


def test_budget_quartiles_at_allowed_ranks(spark, lake):
    got = spark_rows(approx.approx_budget_quantiles_per_genre(spark, lake))
    values = dict(duckdb_rows(lake, """
        WITH c AS (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, original_title
                          ORDER BY (imdb_id IS NOT NULL) DESC) rn FROM film_details)
          WHERE rn = 1 AND imdb_id IS NOT NULL)
        SELECT g, list_sort(list(budget)) FROM (SELECT budget, unnest(genres)['name'] g FROM c WHERE budget > 0)
        WHERE g IS NOT NULL GROUP BY g"""))
    assert {r[0] for r in got} == set(values)
    for genre, n, *qs in got:
        vs = list(values[genre])
        assert n == len(vs)
        for q, p in zip(qs, (0.25, 0.5, 0.75)):
            ranks = [i for i, v in enumerate(vs) if v == q]
            assert ranks, (genre, q)
            assert ranks[0] - 0.01 * n - 1 <= p * n <= ranks[-1] + 1 + 0.01 * n
