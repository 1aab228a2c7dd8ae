"""Storage jobs: round trips, checked overwrite, compaction and registration."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cinelake.plans import storage
from cinelake.plans.films import build_film_dimension
from cinelake.schemas import FILM_DIMENSION, LISTING_TYPED
from cinelake.sources.catalog import drop_table, register_table
from cinelake.sources.lake import Lake
from cinelake.sources.sinks import SchemaMismatch, count_data_files, publish_table, read_raw, sink_raw
from tests.oracle import assert_rows_close, assert_same_bag, spark_rows

CASES = [
    ("listing_csv_roundtrip", storage.LISTING_ROWS_SQL),
    ("landed_text_roundtrip", storage.LANDED_BODIES_SQL),
    ("providers_json_export", storage.PROVIDER_ROWS_SQL),
    ("listing_by_provider_folders", storage.LISTING_ROWS_SQL),
    ("table_overwrite_checked", storage.CREDITS_ROWS_SQL),
    ("listing_compaction", storage.LISTING_RAW_ROWS_SQL),
    ("catalog_registration", storage.TABLE_COUNTS_SQL),
    ("credits_array_roundtrip", storage.CREDITS_ROWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, lake, name, sql):
    assert_same_bag(getattr(storage, name)(spark, lake), lake, sql)


def test_csv_keeps_awkward_titles(spark, scratch):
    # Titles made up for the test: separators, quotes, line breaks, blanks.
    rows = [(1, 'a, "quoted" title', "8"), (2, "two\nlines", "8"), (3, "", "9"), (4, None, "9"),
            (5, "  spaced  ", "9"), (6, "ação 映画", "21"), (7, "back\\slash", "21"), (8, "cr\r\nlf", "21"), (9, "\\N", "21")]
    df = spark.createDataFrame(rows, LISTING_TYPED).repartition(3)
    back = storage.csv_roundtrip(df, os.path.join(scratch, "csv_awkward"), LISTING_TYPED)
    assert sorted(spark_rows(back), key=str) == sorted(rows, key=str)


def test_raw_bodies_come_back_whole(spark, scratch):
    # Bodies made up for the test: line ends of all kinds, backslashes beside them, and no text at all.
    rows = [('{"a":\n1}',), ("a\\n\nb\r\n",), ("\\",), ("\\\\n",), ("\n",), ("",), ("\r",), ("é\\\n\\",), ('{"t":"\\u00e9"}',)]
    path = os.path.join(scratch, "raw_bodies")
    sink_raw(spark.createDataFrame(rows, "body string").repartition(3), "body", path)
    assert sorted(spark_rows(read_raw(spark, path))) == sorted(rows)


def test_second_landing_replaces_the_first(spark, small_lake):
    first = storage.landed_text_roundtrip(spark, small_lake).count()
    assert storage.landed_text_roundtrip(spark, small_lake).count() == spark.table("landed_pages").count() == first
    rows = storage.listing_csv_roundtrip(spark, small_lake)
    assert spark.table("listing_csv").count() == rows.count()


def test_json_export_refuses_existing_folder_unless_overwrite(spark, scratch):
    df = spark.createDataFrame([("8", "Netflix", 55.9)], "id_streaming string, nome_streaming string, valor_streaming double")
    path = os.path.join(scratch, "providers_json")
    storage.export_json(df, path)
    with pytest.raises(Exception):
        storage.export_json(df.union(df), path)
    assert spark.read.json(path).count() == 1
    storage.export_json(df.union(df), path, overwrite=True)
    assert spark.read.schema(df.schema).json(path).count() == 2


def test_per_provider_folders_hold_one_provider_each(spark, scratch):
    rows = [(i, f"t{i}", p) for i, p in enumerate(["8"] * 30 + ["9"] * 3 + ["21"])]
    df = spark.createDataFrame(rows, LISTING_TYPED)
    path = os.path.join(scratch, "per_provider")
    storage.write_json_per_provider(df, path)
    for folder in os.listdir(path):
        if folder.startswith("_provider_id_part="):
            provider = folder.split("=", 1)[1]
            sub = storage.read_json_recursive(spark, os.path.join(path, folder), LISTING_TYPED)
            assert {r.provider_id for r in sub.collect()} == {provider}
    assert sorted(spark_rows(storage.read_json_recursive(spark, path, LISTING_TYPED))) == sorted(rows)


def test_checked_overwrite_refuses_other_schema_and_keeps_rows(spark, scratch):
    root = os.path.join(scratch, "wh_checked")
    good = spark.createDataFrame([(1, "a")], "id bigint, name string")
    publish_table(good, "checked_t", root)
    with pytest.raises(SchemaMismatch):
        storage.overwrite_checked(spark.createDataFrame([("x", 1)], "name string, id bigint"), "checked_t", root)
    assert spark_rows(spark.table("checked_t")) == [(1, "a")]
    storage.overwrite_checked(spark.createDataFrame([(2, "b")], "id bigint, name string"), "checked_t", root)
    assert spark_rows(spark.table("checked_t")) == [(2, "b")]


def test_compaction_bounds_files_and_repoints(spark, small_lake, scratch):
    many = os.path.join(scratch, "many_files")
    Lake(spark, small_lake).listing_raw.repartition(20).write.parquet(many)
    assert count_data_files(spark, many) > 8
    drop_table(spark, "lista_filmes_raw")
    register_table(spark, "lista_filmes_raw", many)
    from cinelake.sources.sinks import compact_table
    dst = os.path.join(scratch, "compacted")
    compact_table(spark, many, dst, 4)
    assert count_data_files(spark, dst) <= 4
    assert sorted(spark_rows(spark.read.parquet(dst)), key=str) == sorted(spark_rows(spark.read.parquet(many)), key=str)


def test_registration_is_idempotent_and_drop_keeps_files(spark, small_lake):
    first = dict(spark_rows(storage.catalog_registration(spark, small_lake)))
    again = dict(spark_rows(storage.catalog_registration(spark, small_lake)))
    assert first == again
    drop_table(spark, "lake.providers")
    drop_table(spark, "lake.providers")
    assert os.path.exists(os.path.join(small_lake, "providers.parquet"))


def test_json_docs_parse_back_to_dimension_rows(spark, lake):
    docs = storage.film_dimension_json_docs(spark, lake)
    parsed = docs.select(F.from_json("doc", FILM_DIMENSION).alias("d")).select("d.*")
    src = Lake(spark, lake)
    dim = build_film_dimension(src.film_details, src.film_credits, src.award_nominations)
    assert_rows_close(spark_rows(parsed), spark_rows(dim))
    assert docs.where(~F.col("doc").contains('"qtd_oscar":')).count() == 0


def test_publishing_replaces_rows_and_schema(spark, scratch):
    root = os.path.join(scratch, "replaced")
    publish_table(spark.createDataFrame([(1, "a")], "id int, name string"), "replaced", root)
    publish_table(spark.createDataFrame([(1, 2.5, True)], "id int, score double, extra boolean"), "replaced", root)
    assert spark_rows(spark.table("replaced").select("score", "extra")) == [(2.5, True)]
    publish_table(spark.createDataFrame([(7,)], "id int"), "replaced", root, "json")
    assert [r["id"] for r in spark.table("replaced").collect()] == [7]


def test_failed_check_leaves_the_old_table(spark, scratch):
    root = os.path.join(scratch, "verified")
    publish_table(spark.createDataFrame([(1,)], "id int"), "verified", root)

    def refuse(written):
        raise RuntimeError(f"{written.count()} rows")

    with pytest.raises(RuntimeError, match="2 rows"):
        publish_table(spark.createDataFrame([(2,), (3,)], "id int"), "verified", root, verify=refuse)
    assert spark_rows(spark.table("verified")) == [(1,)]
