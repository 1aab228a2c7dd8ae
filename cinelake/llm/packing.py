"""Pack documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.bins import pack_lengths
from cinelake.llm.storage import store
from cinelake.llm.tokenizer import load_encoding, share_vocabulary, vocabulary_path
from cinelake.session import ship_package

PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


def pieces_column(spark: SparkSession, vocabulary: str, text: str = "text", capacity: int = 1024, end_id: int = 2) -> Column:
    """Token pieces of each text: its ids and an end id, cut only if longer than ``capacity``.

    The first piece takes what is left over, all others are full.  A null text
    counts as empty, which leaves the end id.
    """
    ship_package(spark)
    shared = share_vocabulary(spark, vocabulary)

    @F.arrow_udf(PIECES)
    def cut(column: pa.Array) -> pa.Array:
        encoding, out = load_encoding(shared.value), []
        special = encoding.special_tokens_set
        for value in column:
            value = value.as_py() or ""
            marked = any(mark in value for mark in special)
            ids = encoding.encode(value, allowed_special="all") if marked else encoding.encode_ordinary(value)
            ids = np.array([*ids, end_id], "<u4")
            bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
            out.append([{"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes())}
                        for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))])
        return pa.array(out, pa.list_(pa.struct([
            ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])))

    return cut(F.col(text))


def assign_sequences(pieces: DataFrame, capacity: int = 1024, length: str = "length", order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: few sequences of at most ``capacity`` tokens, without gaps.

    ``pieces`` must be stored, so that it reads the same each time.  Only the
    counts by length (at most ``capacity`` of them) reach the driver.  Pieces of
    one length are numbered in salted groups, so a length that many share is
    not handled by one task.
    """
    spark = pieces.sparkSession
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    places, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for row in pack_lengths(counts, capacity):
        offset = 0
        for size, each in row.held:
            places.append((size, taken[size], taken[size] + row.bins * each, each, sequence, offset))
            taken[size] += row.bins * each
            offset += size * each
        sequence += row.bins
    layout = spark.createDataFrame(places, "_size long, _from long, _to long, _each long, _sequence long, _offset long")
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salts)))
    before = salted.groupBy(F.col(length).alias("_size"), "_salt").count().select(
        "_size", "_salt", (F.sum("count").over(Window.partitionBy("_size").orderBy("_salt")) - F.col("count")).alias("_before"))
    group = Window.partitionBy(length, "_salt").orderBy(*order)
    ranked = salted.withColumn("_rank", F.row_number().over(group) - 1).withColumnRenamed("_salt", "_own").join(
        before, (F.col(length) == F.col("_size")) & (F.col("_own") == F.col("_salt"))).drop("_size", "_salt", "_own")
    rank = F.col("_rank") + F.col("_before")
    placed = ranked.withColumn("_rank", rank).join(
        F.broadcast(layout), (F.col(length) == F.col("_size")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    place = F.col("_rank") - F.col("_from")
    return placed.withColumns({
        "sequence_id": F.col("_sequence") + F.floor(place / F.col("_each")),
        "offset": F.col("_offset") + place % F.col("_each") * F.col(length),
    }).drop("_rank", "_before", "_size", "_from", "_to", "_each", "_sequence", "_offset")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack documents (doc_id, text): one row per piece, with its place in a sequence.

    Rows with the same or no doc_id are packed as separate documents.
    """
    pieces = docs.select("doc_id", F.inline(pieces_column(docs.sparkSession, vocabulary, "text", capacity, end_id)))
    return assign_sequences(store(pieces), capacity)


def document_packing(spark: SparkSession, lake: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{lake}/documents.parquet")
    return pack_documents(docs, vocabulary_path("byte_bpe_50k.json", tokenizer_dir))
