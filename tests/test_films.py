"""Film model jobs against reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import pytest

from cinelake.plans import films
from cinelake.schemas import CREDITS, DETAILS
from tests.oracle import assert_same_bag, spark_rows

CASES = [
    ("details_clean", films.DETAILS_CLEAN_SQL),
    ("film_dimension", films.FILM_DIMENSION_SQL),
    ("genre_bridge", films.GENRE_BRIDGE_SQL),
    ("primary_studio", films.PRIMARY_STUDIO_SQL),
    ("lead_actor", films.LEAD_ACTOR_SQL),
    ("first_director", films.FIRST_DIRECTOR_SQL),
    ("award_counts", films.AWARD_COUNTS_SQL),
    ("awards_typed", films.AWARDS_TYPED_SQL),
    ("provider_dimension", films.PROVIDER_DIMENSION_SQL),
    ("stage_row_audit", films.STAGE_ROW_AUDIT_SQL),
    ("details_profile", films.DETAILS_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, lake, name, sql):
    assert_same_bag(getattr(films, name)(spark, lake), lake, sql)


def g(*names):
    return [(i, n) for i, n in enumerate(names)]


def c(*names):
    return [(i, n, "XX") for i, n in enumerate(names)]


def _details(spark):
    rows = [
        (1, "tt1", "Alpha", None, None, None, None, None, None, None, None, None, g("Drama", "Comedy"), c("South", "North")),
        (1, None, "Alpha", None, None, None, None, None, None, None, None, None, g("Drama", "Comedy"), c("South", "North")),
        (2, None, "Beta", None, None, None, None, None, None, None, None, None, g("Drama"), c("North")),
        (3, "tt3", "Alpha", None, None, None, None, None, None, None, None, None, [], []),
        (4, "", "Gamma", None, None, None, None, None, None, None, None, None, None, None),
        (5, "tt5", "Omega", None, None, None, None, None, None, None, None, None, g("Horror"), c("East")),
    ]
    return spark.createDataFrame(rows, DETAILS)


def _credits(spark):
    rows = [
        (1, [(10, "Bo", None, 1), (11, "Ana", None, 0)],
         [(20, "Cy", "Writing", "Director"), (21, "Ed", "Directing", "Director"), (22, "Di", "Directing", "Director")]),
        (3, [(12, "Gus", None, 0), (13, "Fay", None, 0)], [(23, "Hal", "Directing", "Assistant Director")]),
        (5, [(14, "Ivy", None, 1)], []),
    ]
    return spark.createDataFrame(rows, CREDITS)


def _awards(spark):
    rows = [("film", "winner"), ("Alpha", "True"), ("Alpha", "True"), ("Alpha", "False"), ("Gamma", None),
            ("Omega", "false"), ("omega", "True"), ("null", "True"), (None, "True")]
    return spark.createDataFrame([(None,) * 5 + r for r in rows], ",".join(f"_c{i} string" for i in range(7)))


def test_dimension_edge_cases(spark):
    dim = films.build_film_dimension(_details(spark), _credits(spark), _awards(spark))
    got = sorted(spark_rows(dim.select("id_filme", "nome_filme", "estudio", "protagonista", "diretor", "qtd_oscar")))
    assert got == [
        (1, "Alpha", "South", "Ana", "Ed", 2),
        (3, "Alpha", None, "Gus", None, 2),
        (4, "Gamma", None, None, None, None),
        (5, "Omega", "East", None, None, 1),
    ]


def test_bridge_and_counts_edge_cases(spark):
    clean = films.clean_details(_details(spark))
    assert sorted(spark_rows(films.genres_of(clean))) == [(1, "Comedy"), (1, "Drama"), (5, "Horror")]
    assert sorted(spark_rows(films.award_wins(_awards(spark)))) == [("Alpha", 2), ("Omega", 1), ("omega", 1)]
    stages = dict(spark_rows(films.stage_counts(_details(spark), _credits(spark), _awards(spark))))
    assert stages == {"raw": 6, "deduplicated": 5, "imdb_filtered": 4, "renamed": 4, "enriched": 4}


def test_dedup_prefers_imdb_and_does_not_depend_on_partitioning(spark):
    details = _details(spark)
    one = spark_rows(films.clean_details(details.coalesce(1)))
    many = spark_rows(films.clean_details(details.repartition(5)))
    assert sorted(one) == sorted(many)
    assert {r[0]: r[2] for r in one}[1] == "tt1"


def test_publish_replaces_dimension(spark, small_lake):
    first = films.film_dimension(spark, small_lake).count()
    again = films.film_dimension(spark, small_lake)
    assert again.count() == first
    assert spark.table("film_dimension").count() == first
    audit = dict(spark_rows(spark.table("film_dimension_audit")))
    assert audit["enriched"] == audit["imdb_filtered"] == first


def test_plan_picks_people_without_explode(spark, lake):
    from cinelake.sources.lake import Lake
    src = Lake(spark, lake)
    plan = films.build_film_dimension(src.film_details, src.film_credits, src.award_nominations)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in text and "Window" not in text


def test_seeded_providers(spark):
    rows = spark_rows(films.seed_providers(spark))
    assert [r[0] for r in rows] == ["8", "384", "119", "337"] and all(isinstance(r[2], float) for r in rows)
