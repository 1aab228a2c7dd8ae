"""Prices over time, the order of subscriptions and award links."""

from __future__ import annotations

from datetime import datetime

import pytest

from cinelake.plans import listing, market
from cinelake.sources.lake import Lake
from tests.oracle import assert_same_bag, spark_rows


@pytest.mark.parametrize("name,sql", [
    ("provider_price_history", market.PROVIDER_PRICE_HISTORY_SQL),
    ("award_film_links", market.AWARD_FILM_LINKS_SQL),
], ids=["prices", "awards"])
def test_matches_reference_sql(spark, lake, name, sql):
    assert_same_bag(getattr(market, name)(spark, lake), lake, sql)


def test_price_periods_close_where_the_price_changes(spark):
    day = lambda d, h=0: datetime(2026, 1, d, h)
    rows = [(1, day(1), 5.0), (2, day(1, 3), 5.0), (3, day(2), 5.0), (4, day(3), None), (5, day(4), 9.0), (6, day(4), 7.0),
            (6, day(4), 7.0), (7, day(6), 5.0)]
    seen = spark.createDataFrame([(i, "a", "BR", at, v) for i, at, v in rows],
                                 "observation_id long, id_streaming string, watch_region string, observed_at timestamp, valor_streaming double")
    got = sorted((r[2], r[3], r[4]) for r in spark_rows(market.price_periods(seen)))
    assert got == [(day(1), day(4), 5.0), (day(4), day(6), 7.0), (day(6), None, 5.0)]


def test_crawls_take_the_price_valid_when_they_began(spark, lake):
    got = {r[:3]: r[3:] for r in spark_rows(market.crawl_price_per_film(spark, lake))}
    pages = spark_rows(Lake(spark, lake).catalog_pages.select("crawl_id", "watch_region", "provider_id", "requested_at"))
    began = {}
    for *key, at in pages:
        began[tuple(key)] = min(at, began.get(tuple(key), at))
    periods = spark_rows(market.price_periods(Lake(spark, lake).table("provider_prices")))
    assert got.keys() == began.keys()
    for key, (at, n, price, each) in got.items():
        valid = [v for p, r, a, b, v in periods if (r, p) == key[1:] and a <= began[key] and (b is None or began[key] < b)]
        assert (at, [price]) == (began[key], valid or [None])
        assert each == (price / n if n and price is not None else None)


def test_each_subscription_adds_the_most_new_films(spark, lake):
    films = {}
    for film, provider in spark_rows(listing.typed_listing(Lake(spark, lake).listing_raw).select("film_id", "provider_id")):
        films.setdefault(provider, set()).add(film)
    left = dict(spark_rows(Lake(spark, lake).providers.select("id_streaming", "valor_streaming")))
    covered, price = set(), 0.0
    for row in sorted(spark_rows(market.subscription_order(spark, lake))):
        best = min(left, key=lambda p: (-len(films.get(p, set()) - covered), left[p], p))
        new = len(films.get(best, set()) - covered)
        covered |= films.get(best, set())
        price += left.pop(best)
        assert row[1:4] == (best, new, len(covered)) and abs(row[4] - price) < 1e-6
    assert not left
