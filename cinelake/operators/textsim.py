"""Near-duplicate texts: word shingles, MinHash signatures and banded LSH.

Everything runs as built-in array expressions inside the JVM: tokenising,
shingling, hashing and the signature minima.  Candidate pairs come only
from texts that agree on a whole band of the signature, so unrelated texts
sharing a common phrase are not paired; every candidate's similarity is
then computed exactly from its shingle sets.

Texts with identical shingle sets are grouped first and enter the LSH as
one representative, so repeated boilerplate does not multiply candidates;
their pairs (similarity 1) are part of the answer and are emitted once
from the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.session import cut_lineage

# Rows per band and number of bands: a pair with similarity s becomes a
# candidate with probability 1 - (1 - s**ROWS)**BANDS, 0.998 at s = 0.8.
ROWS = 4
BANDS = 12


def shingle_hashes(text: Column, size: int = 3) -> Column:
    """Distinct 64-bit hashes of the ``size``-word shingles of a text.

    Words are the lower-cased text split on white space (Unicode included).
    Texts with fewer than ``size`` words give NULL.  Shingles are built by
    zipping the word array with its own shifted copies, so each lambda sees
    only its arguments and the work is linear in the text length.
    """
    words = F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda w: F.length(w) > 0)
    grams = words
    for shift in range(1, size):
        grams = F.zip_with(grams, F.slice(words, F.lit(shift + 1), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    hashes = F.transform(F.filter(grams, lambda g: g.isNotNull()), lambda g: F.xxhash64(g))
    return F.when(F.size(words) >= size, F.array_distinct(hashes))


def _seeded(seed: int):
    """A one-argument hash function of an array element, seeded by ``seed``."""
    return lambda h: F.xxhash64(h, F.lit(seed))


def minhash_signature(hashes: Column, length: int) -> Column:
    """``length`` MinHash values of a hash set, one seeded hash family each."""
    return F.array(*[F.array_min(F.transform(hashes, _seeded(i))) for i in range(length)])


def exact_jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicate_pairs(docs: DataFrame, key: str, text: str, threshold: float = 0.8,
                         rows: int = ROWS, bands: int = BANDS) -> DataFrame:
    """Pairs (a < b) of keys whose shingle sets have Jaccard >= ``threshold``.

    Returns (key_a, key_b, similarity) with the exact similarity.
    """
    hashed = docs.select(F.col(key).alias("k"), shingle_hashes(F.col(text)).alias("hs")).where(
        F.col("hs").isNotNull() & (F.size("hs") > 0)
    )
    # Shingle sets feed four branches below; materialise them once.
    grouped = cut_lineage(hashed.withColumn("set_id", F.xxhash64(F.array_sort("hs"))))
    reps = cut_lineage(grouped.groupBy("set_id").agg(F.first("hs").alias("hs")))
    sig = reps.select("set_id", minhash_signature(F.col("hs"), rows * bands).alias("sig"))
    band_keys = sig.select(
        "set_id",
        F.posexplode(F.array(*[
            F.xxhash64(F.slice("sig", b * rows + 1, rows)) for b in range(bands)
        ])).alias("band", "bucket"),
    )
    a = band_keys.select(F.col("set_id").alias("set_a"), "band", "bucket")
    b = band_keys.select(F.col("set_id").alias("set_b"), "band", "bucket")
    candidates = a.join(b, on=["band", "bucket"]).where(F.col("set_a") < F.col("set_b")).select(
        "set_a", "set_b"
    ).distinct()
    ha = reps.select(F.col("set_id").alias("set_a"), F.col("hs").alias("ha"))
    hb = reps.select(F.col("set_id").alias("set_b"), F.col("hs").alias("hb"))
    similar = candidates.join(ha, on="set_a").join(hb, on="set_b").select(
        "set_a", "set_b", exact_jaccard(F.col("ha"), F.col("hb")).alias("similarity")
    ).where(F.col("similarity") >= threshold)

    members = grouped.select("set_id", "k")
    across = (
        similar.join(members.select(F.col("set_id").alias("set_a"), F.col("k").alias("ka")), on="set_a")
        .join(members.select(F.col("set_id").alias("set_b"), F.col("k").alias("kb")), on="set_b")
        .select("ka", "kb", "similarity")
    )
    # Identical shingle sets: every pair of members is in the answer.
    within = (
        members.select(F.col("set_id"), F.col("k").alias("ka"))
        .join(members.select(F.col("set_id"), F.col("k").alias("kb")), on="set_id")
        .where(F.col("ka") < F.col("kb"))
        .select("ka", "kb", F.lit(1.0).alias("similarity"))
    )
    across = across.select(F.least("ka", "kb").alias("ka"), F.greatest("ka", "kb").alias("kb"), "similarity")
    return across.unionByName(within).select(
        F.col("ka").alias("key_a"), F.col("kb").alias("key_b"), "similarity"
    )
