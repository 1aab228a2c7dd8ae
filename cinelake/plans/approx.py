"""Approximate reports from compact sketches.

These answer catalogue-size and overlap questions at a cost that does not
grow with the number of distinct films per provider: only per-task
summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.sketches import approx_distinct, approx_quantiles, bottom_k_samples, jaccard_from_samples
from cinelake.plans.films import clean_details
from cinelake.plans.listing import typed_listing
from cinelake.sources.lake import Lake

# Bottom-k sample size for overlap: the standard error of a Jaccard
# estimate is at most 0.5 / sqrt(k), 0.0055 here.
OVERLAP_SAMPLE = 8192


def approx_distinct_films_per_provider(spark: SparkSession, lake: str, lg_nom_entries: int = 16) -> DataFrame:
    """Estimated distinct films per provider (exact below 65,536 films)."""
    rows = typed_listing(Lake(spark, lake).listing_raw)
    return approx_distinct(rows, ["provider_id"], "film_id", lg_nom_entries, alias="approx_films")


def approx_provider_overlap(spark: SparkSession, lake: str, k: int = OVERLAP_SAMPLE) -> DataFrame:
    """Estimated Jaccard overlap of provider catalogues from bottom-k samples."""
    rows = typed_listing(Lake(spark, lake).listing_raw)
    samples = bottom_k_samples(rows, "provider_id", "film_id", k)
    return jaccard_from_samples(samples, k).select(
        F.col("key_a").alias("provider_a"), F.col("key_b").alias("provider_b"), "jaccard"
    )


def approx_budget_quantiles_per_genre(spark: SparkSession, lake: str) -> DataFrame:
    """Budget quartiles per genre over cleaned films with a known budget."""
    clean = clean_details(Lake(spark, lake).film_details, ["id", "original_title", "imdb_id", "budget", "genres"])
    values = clean.where(F.col("orcamento") > 0).select(
        "orcamento", F.explode("genres.name").alias("genre")
    ).where(F.col("genre").isNotNull())
    return approx_quantiles(values, ["genre"], "orcamento", [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).select(
        "genre", "n", F.col("p25").cast("bigint"), F.col("p50").cast("bigint"), F.col("p75").cast("bigint")
    )
