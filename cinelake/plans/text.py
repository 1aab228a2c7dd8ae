"""Text reports over film synopses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.textsim import near_duplicate_pairs
from cinelake.sources.lake import Lake


def film_texts(details: DataFrame) -> DataFrame:
    """Each film's longest non-NULL overview (one per film id)."""
    return (
        details.where(F.col("overview").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct(F.length("overview").alias("n"), F.col("overview").alias("t"))).alias("m"))
        .select("id", F.col("m.t").alias("overview"))
    )


def near_duplicate_overviews(spark: SparkSession, lake: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of different films whose synopses are near copies, with exact similarity."""
    texts = film_texts(Lake(spark, lake).film_details)
    return near_duplicate_pairs(texts, "id", "overview", threshold).select(
        F.col("key_a").alias("film_a"), F.col("key_b").alias("film_b"), "similarity"
    )
