"""Compact, mergeable sketches: distinct counts, set similarity, quantiles.

All three are partial aggregates: each task summarises its rows and only
the small summaries are shuffled, so a key holding a third of all rows
costs no more than any other key after the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.ranking import top_k_per_group


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, lg_nom_entries: int = 16,
                    alias: str = "approx") -> DataFrame:
    """Estimated distinct values per key with a theta sketch.

    The sketch keeps every hash while fewer than ``2**lg_nom_entries``
    distinct values have been seen, so small counts are exact; above that
    the relative standard error is about ``2**(-lg_nom_entries / 2)``
    (0.4 % for the default).  Repeated values never change the sketch.
    """
    return df.groupBy(*keys).agg(
        F.round(F.theta_sketch_estimate(F.theta_sketch_agg(F.col(value), lg_nom_entries))).cast("bigint").alias(alias)
    )


def bottom_k_samples(df: DataFrame, key: str, value: str, k: int, salts: int = 64) -> DataFrame:
    """The ``k`` smallest value hashes per key: rows (key, h).

    A two-level reduction: first per (key, salt), then per key, each with a
    partial group limit before its shuffle, so a hot key never sends more
    than ``k`` rows per task and salt.
    """
    hashed = df.select(F.col(key).alias("key"), F.xxhash64(F.col(value)).alias("h")).distinct()
    salted = hashed.withColumn("salt", F.pmod(F.col("h"), F.lit(salts)))
    first = top_k_per_group(salted, ["key", "salt"], k, [F.col("h").asc()], name="_r").drop("_r", "salt")
    return top_k_per_group(first, ["key"], k, [F.col("h").asc()], name="_r").drop("_r")


def jaccard_from_samples(samples: DataFrame, k: int) -> DataFrame:
    """Estimated Jaccard similarity of each pair of keys sharing a sampled hash.

    The bottom-k of a union is the k smallest of the two bottom-k samples,
    and an element of it lies in both sets exactly when it is in both
    samples.  Candidate pairs come from an equi-join on sampled hashes, so
    every pair with a Jaccard well above ``1/k`` is found.  When both sets
    are smaller than ``k`` the samples are the sets and the value is exact.
    """
    a = samples.select(F.col("key").alias("key_a"), "h")
    b = samples.select(F.col("key").alias("key_b"), "h")
    pairs = a.join(b, on="h").where(F.col("key_a") < F.col("key_b")).select("key_a", "key_b").distinct()
    sketches = samples.groupBy("key").agg(F.array_sort(F.collect_list("h")).alias("s"))
    sa = sketches.select(F.col("key").alias("key_a"), F.col("s").alias("sa"))
    sb = sketches.select(F.col("key").alias("key_b"), F.col("s").alias("sb"))
    joined = pairs.join(sa, on="key_a").join(sb, on="key_b")
    union_k = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, k)
    both = F.array_intersect("sa", "sb")
    return joined.select(
        "key_a", "key_b",
        (F.size(F.array_intersect(union_k, both)) / F.size(union_k)).alias("jaccard"),
    )


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Count and approximate quantiles per key.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most ``n / accuracy``.
    """
    q: Column = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
