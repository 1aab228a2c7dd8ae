"""Storage jobs: landing, exports, per-key folders, checked overwrite, compaction.

Every job writes into a fresh folder (or a new table version) and reads
the result back, so its output shows exactly what a downstream reader
would see.  Nothing here deletes a folder it did not create in the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.plans.films import build_film_dimension
from cinelake.plans.listing import typed_listing
from cinelake.schemas import CREDITS, FILM_DIMENSION_COLUMNS, LISTING_TYPED, PROVIDERS
from cinelake.session import run_folder, warehouse_dir
from cinelake.sources.catalog import drop_table, register_table, repoint_table, table_exists
from cinelake.sources.lake import LANDED_TABLES, Lake
from cinelake.sources.sinks import (
    CSV_READ_FIDELITY,
    compact_table,
    count_data_files,
    new_version_path,
    publish_table,
    read_csv_typed,
    read_raw,
    sink_csv,
    sink_json,
    sink_json_per_key,
    sink_raw,
)


# --- building blocks ---------------------------------------------------------

def write_json_per_provider(df: DataFrame, path: str, key: str = "provider_id", mode: str = "errorifexists") -> None:
    """JSON Lines with one sub-folder per provider; the provider id stays in the data."""
    sink_json_per_key(df, key, path, mode=mode)


def read_json_recursive(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every JSON file below ``path``; folder names are not turned into columns."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").json(path)


def export_json(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write JSON Lines; refuses an existing folder unless ``overwrite``."""
    sink_json(df, path, mode="overwrite" if overwrite else "errorifexists")


def serialise_batches(df: DataFrame, batch_size: int = 1000) -> DataFrame:
    """Group rows into batches of at most ``batch_size`` and serialise each as a JSON array.

    Batches are consecutive runs of rows inside one input partition, so the
    grouping needs no global numbering and no batch exceeds the bound.
    """
    local = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    keyed = df.withColumn("_pid", F.spark_partition_id()).withColumn("_batch", F.floor(local / batch_size))
    return keyed.groupBy("_pid", "_batch").agg(
        F.to_json(F.collect_list(F.struct(*df.columns)), {"ignoreNullFields": "false"}).alias("batch")
    ).select("batch")


def parse_batches(batches: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per element of each JSON array text, parsed with ``schema``."""
    return batches.select(F.inline(F.from_json("batch", T.ArrayType(schema))))


def overwrite_checked(df: DataFrame, name: str, root: str) -> str:
    """Replace a table's rows only when ``df`` has the table's schema.

    A mismatch raises before anything is written, so the registered table
    keeps its previous rows and stays readable.
    """
    return publish_table(df, name, root, check_schema=True)


# --- jobs over a lake folder -------------------------------------------------

def csv_roundtrip(df: DataFrame, path: str, schema: T.StructType, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as CSV with a header and read it back with ``schema``."""
    sink_csv(df, path, mode=mode)
    return read_csv_typed(df.sparkSession, path, schema)


def listing_csv_roundtrip(spark: SparkSession, lake: str, warehouse: str | None = None) -> DataFrame:
    """Write the typed listing as CSV with a header and read it back.

    Table ``listing_csv`` then names the new files in place of those of the last run.
    """
    path = new_version_path(warehouse or warehouse_dir(spark), "listing_csv")
    rows = csv_roundtrip(typed_listing(Lake(spark, lake).listing_raw), path, LISTING_TYPED)
    drop_table(spark, "listing_csv")
    register_table(spark, "listing_csv", path, "csv", CSV_READ_FIDELITY | {"header": "true"})
    return rows


def landed_text_roundtrip(spark: SparkSession, lake: str, warehouse: str | None = None) -> DataFrame:
    """Land raw page bodies as text files and read them back whole.

    Table ``landed_pages`` then names the new files in place of those of the last run.
    """
    pages = Lake(spark, lake).catalog_pages
    bodies = pages.dropDuplicates(["response_id"]).where(F.col("body").isNotNull())
    path = new_version_path(warehouse or warehouse_dir(spark), "landed_pages")
    sink_raw(bodies, "body", path)
    repoint_table(spark, "landed_pages", path, "text")
    return read_raw(spark, path, "line")


def providers_json_export(spark: SparkSession, lake: str, overwrite: bool = False) -> DataFrame:
    """Export the provider table as JSON Lines into a new folder and read it back."""
    path = run_folder(spark, "providers_export")
    export_json(Lake(spark, lake).providers.select(*PROVIDERS.fieldNames()), path, overwrite=overwrite)
    return spark.read.schema(PROVIDERS).json(path)


def listing_by_provider_folders(spark: SparkSession, lake: str) -> DataFrame:
    """Typed listing as JSON, one folder per provider, read back recursively."""
    path = run_folder(spark, "listing_by_provider")
    write_json_per_provider(typed_listing(Lake(spark, lake).listing_raw), path)
    return read_json_recursive(spark, path, LISTING_TYPED)


def table_overwrite_checked(spark: SparkSession, lake: str, warehouse: str | None = None) -> DataFrame:
    """Overwrite the curated credits table with new rows after a schema check."""
    root = warehouse or warehouse_dir(spark)
    credits = Lake(spark, lake).film_credits.select(*CREDITS.fieldNames())
    name = "creditos_curados"
    if not table_exists(spark, name):
        publish_table(credits, name, root)
    path = overwrite_checked(credits, name, root)
    return spark.read.parquet(path)


def listing_compaction(spark: SparkSession, lake: str, num_files: int = 8,
                       warehouse: str | None = None) -> DataFrame:
    """Compact the stored listing into at most ``num_files`` files and repoint it.

    The table ``lista_filmes_raw`` is bound to the landed listing if absent;
    the compacted copy is written to a new location, checked, and only then
    does the table point at it.
    """
    root = warehouse or warehouse_dir(spark)
    name = "lista_filmes_raw"
    src = Lake(spark, lake).path("listing_raw")
    register_table(spark, name, src)
    dst = new_version_path(root, name)
    compact_table(spark, src, dst, num_files)
    if count_data_files(spark, dst) > num_files:
        raise RuntimeError(f"compaction wrote more than {num_files} files to {dst}")
    repoint_table(spark, name, dst)
    return spark.read.parquet(dst)


def catalog_registration(spark: SparkSession, lake: str, database: str = "lake") -> DataFrame:
    """Register every landed dataset as an external table and count its rows.

    Each name is dropped if it exists (files stay) and created if absent,
    so a rerun binds the same names to the same locations.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    src = Lake(spark, lake)
    counts = []
    for name in LANDED_TABLES:
        qualified = f"{database}.{name}"
        drop_table(spark, qualified)
        register_table(spark, qualified, src.path(name))
        counts.append(spark.table(qualified).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows")
        ))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def film_dimension_json_docs(spark: SparkSession, lake: str) -> DataFrame:
    """Each film dimension row as one JSON document, NULLs written as null."""
    src = Lake(spark, lake)
    dim = build_film_dimension(src.film_details, src.film_credits, src.award_nominations)
    return dim.select(
        "id_filme", "nome_filme",
        F.to_json(F.struct(*FILM_DIMENSION_COLUMNS), {"ignoreNullFields": "false"}).alias("doc"),
    )


def credits_array_roundtrip(spark: SparkSession, lake: str, batch_size: int = 1000) -> DataFrame:
    """Credits serialised as JSON array batches and parsed back to one row per film."""
    credits = Lake(spark, lake).film_credits.select(*CREDITS.fieldNames())
    return parse_batches(serialise_batches(credits, batch_size), CREDITS)


# --- reference SQL (DuckDB) over the landed tables ---------------------------

LISTING_ROWS_SQL = """
SELECT CAST(_c0 AS BIGINT) AS film_id, _c1 AS title, _c2 AS provider_id
FROM listing_raw
WHERE regexp_full_match(_c0, '[0-9]+') AND TRY_CAST(_c0 AS BIGINT) <> 0 AND _c2 IS NOT NULL
"""

LANDED_BODIES_SQL = """
SELECT body AS line FROM (SELECT DISTINCT response_id, body FROM catalog_pages) WHERE body IS NOT NULL
"""

PROVIDER_ROWS_SQL = "SELECT id_streaming, nome_streaming, valor_streaming FROM providers"

CREDITS_ROWS_SQL = 'SELECT id, "cast", crew FROM film_credits'

LISTING_RAW_ROWS_SQL = "SELECT _c0, _c1, _c2 FROM listing_raw"

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}" for name in LANDED_TABLES
)
