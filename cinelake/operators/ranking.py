"""Ranking operators that stay distributed.

A ``row_number()`` over an unpartitioned window moves every row into one
task.  ``global_rank`` instead range-partitions on the full ordering,
sorts within partitions, and adds each partition's offset: the only data
that meets in one place is one count per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.session import cut_lineage


def global_rank(df: DataFrame, order_by: Sequence[Column], name: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add consecutive ranks 1..N under ``order_by`` without a single-task sort.

    ``order_by`` must be a total order (end it with a unique key) for the
    ranks to be repeatable.  The sorted rows are checkpointed before the
    offsets are computed, so the partition boundaries that the counts
    describe are the boundaries the rows carry.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is computed over that tiny table.
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    ranked = tagged.join(F.broadcast(offsets), on="_pid", how="left")
    return ranked.withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + 1).cast("int")
    ).drop("_pid", "_local", "_off")


def top_k(df: DataFrame, k: int, order_by: Sequence[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order_by`` with ranks 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most k rows per partition; the final numbering sees only k rows.
    """
    head = df.orderBy(*order_by).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], k: int, order_by: Sequence[Column],
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with ranks 1..k.

    The ``rank <= k`` filter lets Spark insert a partial group limit before
    the shuffle, so a hot group sends at most k rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k).withColumn(
        name, F.col(name).cast("int")
    )
