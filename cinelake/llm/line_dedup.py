"""Line deduplication: a line that several documents share stays in the first of them.

Lines travel as hashes.  The hashes are dealt out by range and sorted by
document and line within it, so that each task streams over a line's copies and
keeps those of the first document it meets.  What a document keeps comes back
as a compressed bitmap, so texts need not move with their lines.

A very common line would fill one range.  Its copies are therefore streamed in
slices of documents first, as many as the square root of the number of
documents, and then the first documents of all slices.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.storage import store

BLANKS = " \t\n\v\f\r"


def line_hashes(docs: DataFrame, least: int) -> DataFrame:
    """Each line of at least so many characters: its document, place and 128 bits of hash.

    Lines are compared without blanks at either end and with A-Z in small letters.
    """
    folded = F.split(F.translate("text", ascii_uppercase, ascii_lowercase), "\n")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.size(folded).alias("n_lines"), folded.alias("lines"))
    lines = texts.select("doc_id", "text_id", "n_lines", F.posexplode_outer("lines").alias("line", "key"))
    lines = lines.withColumn("key", F.btrim("key", F.lit(BLANKS))).where(F.char_length("key") >= least)
    return lines.withColumns({"high": F.xxhash64("key"), "low": F.xxhash64(F.lit(1), "key")}).drop("key")


def keep_bitmaps(docs: DataFrame, least: int = 10) -> DataFrame:
    """What each document (doc_id, text) keeps, for those that lose lines.

    A line of ``least`` or more characters that documents share stays, with all
    its copies there, only in the one with the smallest doc_id.  Returns doc_id,
    ``text_id`` (a hash of the text), ``n_dropped`` and ``keep``: the bitmap of
    kept lines, compressed to its runs of ones, each with its first line (from 0)
    and length.  Rows with the same doc_id count as one document.  Those without
    a doc_id or text neither lose lines nor make others lose them.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    slices = max(1, math.isqrt(docs.count()))
    lines = store(line_hashes(docs, least).withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices))))

    within = Window.partitionBy("high", "low", "slice").orderBy("doc_id", "line")
    lines = lines.repartitionByRange("high", "low", "slice").withColumn("first", F.first("doc_id").over(within))
    # The first of each slice meet in one group; the other copies are out already and stay apart.
    lines = lines.withColumn("slice", F.when(F.col("doc_id") > F.col("first"), F.col("slice")).otherwise(-1))
    among = Window.partitionBy("high", "low", "slice").orderBy("doc_id", "line")
    lines = lines.withColumn("first", F.least("first", F.first("doc_id").over(among)))

    lost = lines.where("doc_id > first").groupBy("doc_id", "text_id").agg(
        F.array_sort(F.collect_set("line")).alias("lost"), F.first("n_lines").alias("n_lines"))
    return lost.select("doc_id", "text_id", F.size("lost").cast("long").alias("n_dropped"), _runs_between("lost", "n_lines").alias("keep"))


def _runs_between(lost: str, n: str) -> Column:
    """The runs of lines between lost ones."""
    edges = F.concat(F.array(F.lit(-1)), lost, F.array(n))
    runs = F.zip_with(F.slice(edges, 1, F.size(lost) + 1), F.slice(edges, 2, F.size(lost) + 1), lambda a, b: F.struct(
        (a + 1).alias("first"), (b - a - 1).alias("length")))
    return F.filter(runs, lambda run: run["length"] > 0)


def kept_text(text: Column, keep: Column) -> Column:
    """The lines that a bitmap keeps; without a bitmap, all."""
    lines = F.split(text, "\n")
    runs = F.transform(keep, lambda run: F.slice(lines, run["first"] + 1, run["length"]))
    return F.when(keep.isNull(), text).otherwise(F.array_join(F.flatten(runs), "\n"))


def drop_repeated_lines(docs: DataFrame, least: int = 10) -> DataFrame:
    """``docs`` with only the kept lines in ``text``, and the number of lines before (``n_lines``) and lost (``n_dropped``).

    Columns of these names are replaced.  A null text stays null and counts as one empty line.
    """
    bitmaps = keep_bitmaps(docs, least).select(F.struct("doc_id", "text_id").alias("_document"), F.struct("keep", "n_dropped").alias("_lines"))
    bitmaps = bitmaps.hint("shuffle_hash")  # hold the bitmaps while the texts stream past, instead of sorting texts
    rows = docs.withColumn("_document", F.struct("doc_id", F.xxhash64("text").alias("text_id"))).join(bitmaps, "_document", "left")
    return rows.withColumns({
        "n_lines": F.coalesce(F.size(F.split("text", "\n")), F.lit(1)).cast("long"),
        "n_dropped": F.coalesce("_lines.n_dropped", F.lit(0)),
        "text": kept_text(F.col("text"), F.col("_lines.keep")),
    }).drop("_document", "_lines")


def document_lines(spark: SparkSession, lake: str) -> DataFrame:
    """Lines before and lost of every document, and a digest of the kept ones."""
    docs = spark.read.parquet(f"{lake}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
