"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from cinelake.plans import analytics, films
from cinelake.sources.lake import Lake


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def static_plans(spark):
    """Plan without adaptive execution, so the static operators are visible."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_top_k_per_provider_limits_before_the_shuffle(spark, lake, static_plans):
    lines = _plan(analytics.provider_top_films(spark, lake)).splitlines()
    partial = [i for i, line in enumerate(lines) if re.search(r"WindowGroupLimit .*Partial", line)]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(provider_id" in line]
    assert partial and exchange and partial[0] > exchange[0]


def test_dimension_scans_only_needed_columns_and_pushes_filters(spark, lake, static_plans):
    src = Lake(spark, lake)
    plan = _plan(films.build_film_dimension(src.film_details, src.film_credits, src.award_nominations))
    awards_scan = [line for line in plan.splitlines() if "FileScan" in line and "_c5" in line][0]
    assert "_c0" not in awards_scan and "PushedFilters: [IsNotNull(_c5)" in awards_scan
    details_scan = [line for line in plan.splitlines() if "FileScan" in line and "imdb_id" in line][0]
    assert "genres" not in details_scan


def test_only_the_provider_dimension_is_broadcast_by_hint(spark, lake):
    df = analytics.cheapest_provider_per_film(spark, lake)
    hinted = df._jdf.queryExecution().analyzed().toString()
    assert hinted.count("ResolvedHint") == 1 and "id_streaming" in hinted
