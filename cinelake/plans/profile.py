"""Reports about the landed tables themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators.keys import minimal_keys
from cinelake.sources.lake import LANDED_TABLES, Lake


def table_keys(spark: SparkSession, lake: str) -> DataFrame:
    """All minimal keys of each landed table, to choose keys for merging and joining."""
    src = Lake(spark, lake)
    found = [(name, key) for name in (*LANDED_TABLES, "provider_prices") for key in minimal_keys(src.table(name))]
    return spark.createDataFrame(found, "table_name string, key_columns array<string>")
