"""Streaming jobs: the final result equals the batch job, across restarts."""

from __future__ import annotations

import datetime as dt
import json
import os



from cinelake.plans import listing
from cinelake.streaming import ingest
from tests.oracle import assert_rows_close, spark_rows

T0 = dt.datetime(2026, 5, 1, 10, 0, 0)


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, name))


def _page(page, ids):
    return json.dumps({"page": page, "results": [{"id": i, "title": f"t{i}", "original_title": f"o{i}"} for i in ids],
                       "total_pages": 2, "total_results": 3})


PAGES = ("response_id bigint, crawl_id bigint, watch_region string, provider_id string, page bigint, url string, "
         "requested_at timestamp, status int, body string")


def test_listing_stream_equals_batch_load_across_restart(spark, scratch):
    base = os.path.join(scratch, "stream_pages")
    source, out, ckpt = (os.path.join(base, x) for x in ("source", "out", "ckpt"))
    first = [
        (1, 1, "BR", "8", 1, "u", _at(0), 200, _page(1, [10, 11])),
        (2, 1, "BR", "8", 2, "u", _at(1), 429, "{}"),
    ]
    second = [
        (3, 1, "BR", "8", 2, "u", _at(5), 200, _page(2, [12])),
        # an older response for page 1 landing late must not replace the newer one
        (0, 1, "BR", "8", 1, "u", _at(-30), 200, _page(1, [99])),
        (3, 1, "BR", "8", 2, "u", _at(5), 200, _page(2, [12])),
    ]
    third = [(4, 1, "BR", "8", 1, "u", _at(60), 200, _page(1, [13, 14, 15]))]
    _land(spark, first, PAGES, source, "f1")
    got1 = spark_rows(ingest.listing_ingest(spark, source, out, ckpt).select("page", "position", "film_id"))
    assert sorted(got1) == [(1, 0, 10), (1, 1, 11)]
    _land(spark, second, PAGES, source, "f2")
    _land(spark, third, PAGES, source, "f3")
    got = ingest.listing_ingest(spark, source, out, ckpt)
    everything = spark.createDataFrame(first + second + third, PAGES)
    want = listing.listing_rows(listing.chosen_pages(everything))
    assert_rows_close(spark_rows(got), spark_rows(want))
    assert sorted(r[0] for r in spark_rows(ingest.quarantined_pages(spark, out).select("response_id"))) == [2]
    # Nothing new landed: the compacted snapshot alone gives the same listing.
    again = ingest.listing_ingest(spark, source, out, ckpt)
    assert_rows_close(spark_rows(again), spark_rows(want))


RESPONSES = ("response_id bigint, endpoint string, film_id bigint, url string, attempt int, fetched_at timestamp, "
             "landed_at timestamp, status int, body string")


def _doc(film, pop):
    return json.dumps({"id": film, "original_title": f"T{film}", "imdb_id": f"tt{film}", "popularity": pop,
                       "genres": [{"id": 1, "name": "Drama"}]})


def test_hourly_counts_include_late_rows_once(spark, scratch):
    base = os.path.join(scratch, "stream_hourly")
    source, out, ckpt = (os.path.join(base, x) for x in ("source", "out", "ckpt"))
    rows1 = [(1, "details", 7, "u", 1, _at(5), _at(5), 200, "{}"), (2, "details", 8, "u", 1, _at(70), _at(71), 429, None)]
    rows2 = [(1, "details", 7, "u", 1, _at(5), _at(5), 200, "{}"),
             (3, "credits", 7, "u", 1, _at(10), _at(60 * 24 * 3), 200, "{}")]
    _land(spark, rows1, RESPONSES, source, "f1")
    ingest.fetch_status_hourly(spark, source, out, ckpt)
    _land(spark, rows2, RESPONSES, source, "f2")
    got = sorted(spark_rows(ingest.fetch_status_hourly(spark, source, out, ckpt)))
    h10, h11, h12 = (dt.datetime(2026, 5, 1, h) for h in (10, 11, 12))
    assert got == sorted([("details", h10, h11, 200, 1), ("details", h11, h12, 429, 1), ("credits", h10, h11, 200, 1)])


def test_listing_stopped_between_writes_loses_no_rows(spark, scratch):
    out = os.path.join(scratch, "stopped_listing")
    batch = spark.createDataFrame([(1, 1, "BR", "8", 1, "u", _at(0), 200, _page(1, [10, 11]))], PAGES)
    write, written = ingest.write_batch_once, []

    def stop_after_one(df, root, batch_id):
        if "versions" in root:
            raise KeyboardInterrupt
        written.append(root)
        write(df, root, batch_id)

    ingest.write_batch_once = stop_after_one
    try:
        ingest._listing_batch(out)(batch, 0)
    except KeyboardInterrupt:
        pass
    finally:
        ingest.write_batch_once = write
    assert written and ingest.current_listing(spark, out).count() == 0
    ingest._listing_batch(out)(batch, 0)
    assert ingest.current_listing(spark, out).count() == 2
