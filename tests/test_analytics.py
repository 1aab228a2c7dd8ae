"""Reports against reference SQL and a distributed-rank check."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinelake.operators.ranking import global_rank
from cinelake.plans import analytics
from tests.oracle import assert_rows_close, assert_same_bag, spark_rows

CASES = [
    ("genres_per_film", analytics.GENRES_PER_FILM_SQL),
    ("provider_top_films", analytics.PROVIDER_TOP_FILMS_SQL),
    ("provider_genre_counts", analytics.PROVIDER_GENRE_COUNTS_SQL),
    ("cheapest_provider_per_film", analytics.CHEAPEST_PROVIDER_PER_FILM_SQL),
    ("provider_catalog_value", analytics.PROVIDER_CATALOG_VALUE_SQL),
    ("provider_catalog_overlap", analytics.PROVIDER_CATALOG_OVERLAP_SQL),
    ("film_provider_bridge", analytics.FILM_PROVIDER_BRIDGE_SQL),
    ("director_filmography", analytics.DIRECTOR_FILMOGRAPHY_SQL),
    ("actor_lead_counts", analytics.ACTOR_LEAD_COUNTS_SQL),
    ("studio_rankings", analytics.STUDIO_RANKINGS_SQL),
    ("genre_year_trends", analytics.GENRE_YEAR_TRENDS_SQL),
    ("director_also_actor", analytics.DIRECTOR_ALSO_ACTOR_SQL),
    ("title_collisions", analytics.TITLE_COLLISIONS_SQL),
    ("duplicate_details_report", analytics.DUPLICATE_DETAILS_REPORT_SQL),
    ("top_cast_persons", analytics.TOP_CAST_PERSONS_SQL),
    ("award_title_mismatches", analytics.AWARD_TITLE_MISMATCHES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, lake, name, sql):
    assert_same_bag(getattr(analytics, name)(spark, lake), lake, sql)


def test_global_rank_is_consecutive_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("v"), F.col("id").alias("k"))
    ranked = spark_rows(global_rank(df, [F.col("v").desc(), F.col("k").asc()], num_partitions=7))
    ranked.sort(key=lambda r: r[2])
    assert [r[2] for r in ranked] == list(range(1, 5001))
    assert [(r[0], r[1]) for r in ranked] == sorted(((r[0], r[1]) for r in ranked), key=lambda t: (-t[0], t[1]))


def test_overlap_from_provider_sets_matches_pairwise(spark):
    pairs = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, "c"), (2, "a"), (2, "b"), (3, "c"), (4, "a")], "film_id bigint, provider_id string"
    )
    got = sorted(spark_rows(analytics.catalog_overlap(pairs)))
    assert_rows_close(got, [("a", "b", 2, 3, 2 / 3), ("a", "c", 1, 4, 0.25), ("b", "c", 1, 3, 1 / 3)])


def test_ratings_keep_rows_apart_that_differ_in_nulls(spark):
    from cinelake.plans.analytics import film_ratings
    from cinelake.schemas import DETAILS

    blank = {f.name: None for f in DETAILS}
    rows = [blank | {"id": 1, "vote_average": 8.0, "budget": 5}, blank | {"id": 1, "vote_average": 8.0, "revenue": 5},
            blank | {"id": 1, "vote_average": 2.0}]
    details = spark.createDataFrame([tuple(r[f.name] for f in DETAILS) for r in rows], DETAILS)
    assert film_ratings(details).first()["rating"] == 6.0
