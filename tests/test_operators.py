"""Small operators and sources on hand-built rows, including odd ones."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.functions import columns as C
from cinelake.operators import relational as R
from cinelake.plans.listing import catalog_listing
from cinelake.sources import catalog, readers, sinks
from tests.oracle import spark_rows

ROW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("s", T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])),
])


def _df(spark):
    return spark.createDataFrame(
        [(1, "x", ["p", "q"], (1, "u")), (1, "x", ["p", "q"], (1, "u")), (2, None, [], (2, "v")),
         (3, "", None, None), (None, "id", ["r"], (3, "w"))],
        ROW,
    )


def test_projections(spark):
    df = _df(spark)
    assert R.project_alias(df, "id", label="name").columns == ["id", "label"]
    assert spark_rows(R.project_field(df, {"a": "s.a"}).select("a").where("id = 2")) == [(2,)]
    assert R.flatten_struct(df, "s", ["id"]).columns == ["id", "a", "b"]
    assert spark_rows(R.tag_literal(df, "src", "8").select("src").distinct()) == [("8",)]
    assert R.rename_columns(df, {"name": "nome", "missing": "x"}).columns == ["id", "nome", "tags", "s"]
    assert R.drop_columns(df, "tags", "s").columns == ["id", "name"]


def test_filters(spark):
    df = _df(spark)
    assert R.filter_equals(df, "id", 1).count() == 2
    assert R.filter_not_null(df, "name").count() == 4
    assert R.filter_nested(df, {"s.a": 1, "s.b": "u"}).count() == 2
    assert sorted(spark_rows(R.filter_header_rows(df, "name", "id").select("id")), key=str) == [(1,), (1,), (3,)]
    flags = spark.createDataFrame([("False",), (None,), ("winner",), ("false",), ("True",)], "f string")
    assert sorted(spark_rows(R.filter_not_in_default(flags, "f", "False", ["False", "winner"]))) == [("True",), ("false",)]
    titles = spark.createDataFrame([("null",), (None,), ("A",)], "t string")
    assert spark_rows(R.filter_null_token(titles, "t")) == [("A",)]
    assert R.filter_nonempty_array(df, "tags").count() == 3


def test_aggregations_and_dedup(spark):
    df = _df(spark)
    assert spark_rows(R.count_rows(df)) == [(5,)]
    assert spark_rows(R.count_rows(df, F.col("id") > 1)) == [(2,)]
    assert spark_rows(R.profile_non_null(df, ["id", "name", "tags"])) == [(5, 4, 4, 4)]
    assert sorted(spark_rows(R.group_count(df, ["id"])), key=str) == sorted([(1, 2), (2, 1), (3, 1), (None, 1)], key=str)
    assert R.distinct_keys(df, "id", "film_id").count() == 4
    pick = spark.createDataFrame([(1, None, 5), (1, "tt", 1), (2, None, 3)], "k bigint, imdb string, v bigint")
    got = sorted(spark_rows(R.dedup_by_key(pick, ["k"], prefer=[F.col("imdb").isNotNull()])))
    assert got == [(1, "tt", 1), (2, None, 3)]
    latest = spark.createDataFrame([(1, 10, 1, "a"), (1, 10, 2, "b"), (1, 9, 9, "c")], "k int, t int, r int, v string")
    assert spark_rows(R.latest_per_key(latest, ["k"], ["t", "r"], ["v"])) == [(1, "b")]
    assert spark_rows(R.latest_where(latest, ["k"], ["t", "r"], F.col("v") != "b", ["v"])) == [(1, "a")]


def test_window_limit_union_and_joins(spark):
    lines = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (2, 5, "c")], "o int, n int, v string")
    assert sorted(spark_rows(R.first_per_group(lines, ["o"], [F.col("n")]))) == [(1, 1, "a"), (2, 5, "c")]
    assert spark_rows(R.limit_rows(lines, 1, [F.col("n").desc()])) == [(2, 5, "c")]
    assert R.union_positional(lines, lines.select("o", "n", "v")).count() == 6
    left = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "k int, v string")
    assert R.join_left_key(left, right, "k", ["v"]).count() == 4
    got = sorted(spark_rows(R.join_left_aggregate(left, right, "k", "n")))
    assert got == [(1, 2), (2, 1), (3, None)]


def test_arrays_and_json(spark):
    df = _df(spark)
    assert R.explode_array(df, "tags", "tag").count() == 5
    assert R.explode_array(df, "tags", "tag", keep_array=True, pos="i").columns == ["id", "name", "tags", "s", "i", "tag"]
    assert sorted(spark_rows(df.select(R.array_length("tags"))), key=str) == sorted([(2,), (2,), (0,), (None,), (1,)], key=str)
    docs = R.to_json_docs(df.where("id = 3"), ["id", "name", "tags"])
    assert json.loads(spark_rows(docs.select("doc"))[0][0]) == {"id": 3, "name": "", "tags": None}
    assert spark_rows(df.select(C.null_default("name", "?")).where("id = 2")) == [("?",)]


def test_json_readers(spark, scratch):
    texts = spark.createDataFrame([('{"id": 1, "name": "a"}',), ("[1",), ('{"id": "x"}',)], "t string")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    parsed = spark_rows(readers.parse_json_docs(texts, "t", schema).select("doc.*"))
    assert parsed == [(1, "a"), (None, None), (None, None)]
    arrays = spark.createDataFrame([('[{"id": 1}, {"id": 2}]',), ("[]",)], "t string")
    assert spark_rows(readers.parse_json_array(arrays, "t", schema)) == [(1, None), (2, None)]
    root = os.path.join(scratch, "nested_json")
    sinks.sink_json_per_key(spark.createDataFrame([(1, "a"), (2, "b")], schema), "name", root)
    assert sorted(spark_rows(readers.scan_json(spark, root, schema, recursive=True))) == [(1, "a"), (2, "b")]


def test_csv_positional_and_catalog(spark, scratch):
    path = os.path.join(scratch, "positional")
    spark.createDataFrame([(1, "a,b", "8")], "id int, original_title string, streaming string").coalesce(1) \
        .write.csv(path, header=True)
    raw = readers.scan_csv_positional(spark, path)
    assert sorted(spark_rows(raw), key=str) == sorted([("id", "original_title", "streaming"), ("1", "a,b", "8")], key=str)
    table_dir = os.path.join(scratch, "cat_table")
    spark.range(3).write.parquet(table_dir)
    catalog.drop_table(spark, "t_cat")
    catalog.register_table(spark, "t_cat", table_dir)
    catalog.register_table(spark, "t_cat", os.path.join(scratch, "elsewhere"))
    assert catalog.scan_catalog_table(spark, "t_cat").count() == 3
    assert readers.scan_table_path(spark, table_dir).count() == 3
    got = catalog.temp_view_sql(spark, "WITH x AS (SELECT id FROM v WHERE id > 0) SELECT count(*) FROM x",
                                v=spark.range(3))
    assert spark_rows(got) == [(2,)]
    catalog.drop_table(spark, "t_cat")
    catalog.drop_table(spark, "t_cat")
    assert os.path.exists(table_dir)
    providers = readers.inline_table(spark, [("8", "Netflix", 55.9)], "id string, name string, price double")
    assert providers.count() == 1


def test_catalog_listing_keeps_repeats(spark):
    body = json.dumps({"page": 1, "results": [{"id": 5, "title": "Loc", "original_title": "Orig"}],
                       "total_pages": 1, "total_results": 1})
    pages = spark.createDataFrame([("8", 200, body), ("9", 200, body), ("9", 200, body), ("9", 500, None)],
                                  "provider_id string, status int, body string")
    got = sorted(spark_rows(catalog_listing(pages)))
    assert got == [(5, "Loc", "8"), (5, "Loc", "9"), (5, "Loc", "9")]
