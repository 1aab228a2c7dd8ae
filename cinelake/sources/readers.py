"""Readers for landed files and JSON text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.functions.columns import col_


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              recursive: bool = False) -> DataFrame:
    """Read JSON Lines files; ``recursive`` reads nested per-key folders."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.json(path)


def scan_csv_positional(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read CSV without a header: every column is text named ``_c0.._cN``.

    A header line written at the top of each file arrives as a data row,
    which the consumer must drop (see ``filter_header_rows``).
    """
    return spark.read.options(**options).csv(path, header=False)


def scan_table_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a columnar table by location."""
    return spark.read.format(fmt).load(path)


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType | str) -> DataFrame:
    """A small table from literal rows (a dimension seed)."""
    return spark.createDataFrame(list(rows), schema)


def parse_json_docs(df: DataFrame, c: str | Column, schema: T.StructType, alias: str = "doc",
                    keep: Sequence[str] = ()) -> DataFrame:
    """Parse each JSON text into one typed struct with a declared schema.

    Malformed text gives a struct whose fields are all NULL; a field of the
    wrong JSON type gives NULL in that field only.
    """
    return df.select(*keep, F.from_json(col_(c), schema).alias(alias))


def parse_json_array(df: DataFrame, c: str | Column, element_schema: T.StructType,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Parse a top-level JSON array text into one row per element."""
    parsed = df.select(*keep, F.from_json(col_(c), T.ArrayType(element_schema)).alias("_arr"))
    return parsed.select(*keep, F.inline("_arr"))
