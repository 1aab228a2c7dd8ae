"""Listing jobs against reference SQL, plus hand-built pages."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cinelake.plans import listing
from tests.oracle import assert_same_bag, spark_rows

CASES = [
    ("listing_typed", listing.LISTING_TYPED_SQL),
    ("listing_work_list", listing.LISTING_WORK_LIST_SQL),
    ("request_urls", listing.REQUEST_URLS_SQL),
    ("listing_crawl_load", listing.LISTING_CRAWL_LOAD_SQL),
    ("page_quarantine", listing.PAGE_QUARANTINE_SQL),
    ("listing_reconcile", listing.LISTING_RECONCILE_SQL),
    ("crawl_resume_plan", listing.CRAWL_RESUME_PLAN_SQL),
    ("listing_snapshot_diff", listing.LISTING_SNAPSHOT_DIFF_SQL),
    ("crawl_coverage", listing.CRAWL_COVERAGE_SQL),
    ("listing_title_drift", listing.LISTING_TITLE_DRIFT_SQL),
    ("stored_listing_reconcile", listing.STORED_LISTING_RECONCILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, lake, name, sql):
    assert_same_bag(getattr(listing, name)(spark, lake), lake, sql)


def _page(page, total_pages, total_results, ids):
    return json.dumps({"page": page, "results": [{"id": i, "title": f"t{i}", "original_title": f"o{i}"} for i in ids],
                       "total_pages": total_pages, "total_results": total_results})


PAGES_SCHEMA = ("response_id bigint, crawl_id bigint, watch_region string, provider_id string, page bigint, "
                "url string, requested_at timestamp, status int, body string")


def _pages(spark):
    t0 = dt.datetime(2026, 1, 1)
    def at(minutes):
        return t0 + dt.timedelta(minutes=minutes)
    rows = [
        # provider 8: two pages; page 1 twice (with and without page parameter), a 429 then a retry
        (1, 1, "BR", "8", 1, "u", at(0), 200, _page(1, 2, 3, [10, 11])),
        (2, 1, "BR", "8", 1, "u", at(1), 200, _page(1, 2, 3, [10, 11])),
        (3, 1, "BR", "8", 2, "u", at(2), 429, '{"status_code":25}'),
        (4, 1, "BR", "8", 2, "u", at(3), 200, _page(2, 2, 3, [12])),
        (4, 1, "BR", "8", 2, "u", at(3), 200, _page(2, 2, 3, [12])),
        # provider 9: truncated body on page 1, page 2 fine
        (5, 1, "BR", "9", 1, "u", at(4), 200, '{"page":1,"results":[{"id":1'),
        (6, 1, "BR", "9", 2, "u", at(5), 200, _page(2, 3, 50, [13])),
        # provider 10: no films at all
        (7, 1, "BR", "10", 1, "u", at(6), 200, _page(1, 0, 0, [])),
        # provider 11: 600 declared pages, only page 1 landed; a non-integer page elsewhere
        (8, 1, "BR", "11", 1, "u", at(7), 200, _page(1, 600, 12000, [14])),
        (9, 1, "BR", "11", 2, "u", at(8), 200, '{"page":2.5,"results":[],"total_pages":600,"total_results":1}'),
        (10, 1, "BR", "11", 3, "u", at(9), 500, None),
    ]
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def test_load_reconcile_and_plan_on_hand_built_pages(spark):
    pages = _pages(spark)
    rows = sorted(spark_rows(listing.listing_rows(listing.chosen_pages(pages)).select("provider_id", "page", "position", "film_id")))
    assert rows == [("11", 1, 0, 14), ("8", 1, 0, 10), ("8", 1, 1, 11), ("8", 2, 0, 12), ("9", 2, 0, 13)]

    rec = {r[1]: r[2:] for r in spark_rows(listing.reconcile(pages))}
    assert rec["8"] == (3, 3, 0, True, False)
    assert rec["9"] == (None, 1, None, False, None)
    assert rec["10"] == (0, 0, 0, True, False)
    assert rec["11"] == (12000, 1, -11999, False, True)

    plan = spark_rows(listing.resume_plan(pages).select("provider_id", "page", "last_status"))
    by_provider = {}
    for provider, page, status in plan:
        by_provider.setdefault(provider, []).append((page, status))
    assert "8" not in by_provider and "10" not in by_provider
    assert by_provider["9"] == [(1, 200)]
    eleven = sorted(by_provider["11"])
    assert len(eleven) == 499 and eleven[0] == (2, 200) and eleven[1] == (3, 500) and eleven[-1] == (500, None)

    quarantined = sorted(spark_rows(listing.quarantine(pages).select("response_id", "reason")))
    assert quarantined == [(3, "http_error"), (5, "malformed"), (9, "malformed"), (10, "http_error")]


def test_typed_listing_keeps_only_real_rows(spark):
    # Rows made up for the test: header, placeholder, broken halves, repeats.
    raw = spark.createDataFrame(
        [("id", "original_title", "streaming"), ("0", None, None), (None, "x", "8"), ("12", "A, b", "8"),
         ("12", "A, b", "8"), ("0012", " spaced ", "9"), ("rest of title", "8", None), ("-5", "neg", "8"),
         ("7", "", "8"), ("8", "no provider", None)],
        "_c0 string, _c1 string, _c2 string",
    )
    assert sorted(spark_rows(listing.typed_listing(raw)), key=str) == sorted(
        [(12, "A, b", "8"), (12, "A, b", "8"), (12, " spaced ", "9"), (7, "", "8")], key=str
    )


def test_coverage_on_hand_built_pages(spark):
    cov = {r[1]: r[3:] for r in spark_rows(listing.coverage(_pages(spark)))}
    assert cov["8"] == (2, 2, 3, 3, True)
    assert cov["9"] == (None, 0, None, 1, False)
    assert cov["10"] == (0, 0, 0, 0, True)
    assert cov["11"] == (500, 1, 10000, 1, False)
