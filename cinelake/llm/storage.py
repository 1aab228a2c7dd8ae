"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import checkpoint_dir, run_id


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet where all executors can read it, and read it from there.

    Later steps then see the same rows even if executors are lost, and read
    only the columns they use.
    """
    spark = df.sparkSession
    path = posixpath.join(checkpoint_dir(spark), f"table-{run_id()}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def size_checked(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df``, marked for broadcast if it has no more than so many rows; else Spark shuffles it.

    For stored tables of ids and other short rows.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
