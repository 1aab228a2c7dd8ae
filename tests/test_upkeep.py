"""Bucketed tables, and upkeep of the film model against a full rebuild."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cinelake.plans import upkeep
from cinelake.sources.buckets import bucket_of, publish_buckets, read_buckets, replace_buckets, touched_buckets
from cinelake.sources.lake import Lake
from tests.oracle import spark_rows


def test_only_touched_buckets_are_rewritten(spark, scratch):
    root = os.path.join(scratch, "buckets")
    rows = spark.range(500).withColumn("v", F.lit("old"))
    publish_buckets(rows, "in_buckets", root, "id", 16)
    files = set(spark.table("in_buckets").inputFiles())
    numbers = touched_buckets(spark.createDataFrame([(3,), (4,), (3,)], "x long"), "in_buckets")
    assert len(numbers) <= 2
    old = read_buckets(spark, "in_buckets", numbers)
    assert 0 < old.count() < 500 and set(old.inputFiles()) < files
    replace_buckets(old.where("id != 4").withColumn("v", F.when(F.col("id") == 3, "new").otherwise("old")), "in_buckets", root, numbers)
    assert len(files - set(spark.table("in_buckets").inputFiles())) == len(old.inputFiles())
    assert spark.table("in_buckets").columns == ["id", "v"]
    got = dict(spark_rows(spark.table("in_buckets")))
    assert got == {i: "new" if i == 3 else "old" for i in range(500) if i != 4}


def test_a_table_may_become_empty_and_fill_again(spark, scratch):
    root = os.path.join(scratch, "buckets_empty")
    publish_buckets(spark.range(0), "may_be_empty", root, "id", 4)
    assert spark.table("may_be_empty").count() == 0
    number = spark.range(1).select(bucket_of("id", 4)).first()[0]
    replace_buckets(spark.range(1), "may_be_empty", root, [number])
    assert spark_rows(spark.table("may_be_empty")) == [(0,)]
    replace_buckets(spark.range(0), "may_be_empty", root, [number])
    assert spark.table("may_be_empty").count() == read_buckets(spark, "may_be_empty", [number]).count() == 0


def test_only_changed_films_are_computed_anew(spark, lake, scratch, monkeypatch):
    src, root = Lake(spark, lake), os.path.join(scratch, "changed_films")
    upkeep.start_model(src.film_details, src.film_credits, src.award_nominations, root, buckets=1)
    film = src.fetch_responses.where("endpoint = 'details' AND status = 200").select(F.min("film_id")).first()[0]
    built, build = [], upkeep.build_film_dimension
    monkeypatch.setattr(upkeep, "build_film_dimension", lambda details, *rest: built.append(
        {r["id"] for r in details.select("id").collect()}) or build(details, *rest))
    stored = spark.table("filmes").count()
    assert upkeep.refresh_model(spark, src.fetch_responses.where(F.col("film_id") == film), src.award_nominations, root) == [0]
    assert len(built) == 1 and film in built[0] and len(built[0]) <= 2
    assert abs(spark.table("filmes").count() - stored) <= 2
