"""Benchmark decontamination: an FM-index of each shard, searched for benchmark phrases.

A shard is one batch of documents in a task.  Runs of words that no benchmark
item uses cannot hold a phrase, so the index covers the other runs: those of
at least the shortest phrase's length, made only of benchmark words.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.fm_index import FMIndex
from cinelake.llm.words import ALPHANUMERIC, find_words, text_buffer, words_per_text
from cinelake.session import ship_package

#: Benchmark text that is searched for at once; more is searched for in several parts.
PART_BYTES = 16 << 20

FOUND = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint,first_word:bigint,last_word:bigint>>,items:array<string>>"


class Phrases:
    """Every window of ``size`` words of some benchmark items; a shorter item is one window."""

    def __init__(self, items: list[str], texts: list[str | None], size: int):
        data, offsets = text_buffer(pa.array(texts, pa.string()))
        starts, _, hashes = find_words(data, offsets, ALPHANUMERIC)
        bounds = words_per_text(starts, offsets)
        self.vocabulary, ids = np.unique(hashes, return_inverse=True)
        windows: dict[tuple, set[str]] = {}
        for item, a, b in zip(items, bounds[:-1], bounds[1:], strict=True):
            for at in range(a, max(b - size, a) + 1 if b > a else a):
                windows.setdefault(tuple(ids[at:min(at + size, b)] + 1), set()).add(item)
        self.items = [sorted(x) for x in windows.values()]
        self.lengths = np.array([len(x) for x in windows], np.int64)
        self.symbols = np.array([(0,) * (size - len(x)) + x for x in windows], np.int64).reshape(len(windows), size)

    def find(self, column: pa.Array) -> list[dict]:
        """For each text its word count, merged spans that hold phrases, and whose phrases these are."""
        data, offsets = text_buffer(column)
        starts, ends, hashes = find_words(data, offsets, ALPHANUMERIC)
        bounds = words_per_text(starts, offsets)
        out = [{"n_words": int(n), "spans": [], "items": []} for n in np.diff(bounds)]
        if not len(self.items) or not len(hashes):
            return out
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        symbols = np.where(self.vocabulary[at] == hashes, at + 1, 0)
        known = symbols > 0
        heads = np.zeros(len(known) + 1, bool)
        heads[bounds] = True
        begins = np.flatnonzero(known & (heads[:-1] | ~np.concatenate([[False], known[:-1]])))
        stops = np.flatnonzero(known & (heads[1:] | ~np.concatenate([known[1:], [False]]))) + 1
        long = stops - begins >= self.lengths.min()
        begins, stops = begins[long], stops[long]
        if not len(begins):
            return out
        # The runs one after another, each followed by a symbol that is in no phrase.
        lengths = stops - begins + 1
        to = np.concatenate([[0], np.cumsum(lengths)])
        word = np.arange(to[-1]) - np.repeat(to[:-1] - begins, lengths)
        text = np.append(symbols, 0)[word]
        text[to[1:] - 1] = len(self.vocabulary) + 1
        index = FMIndex(text)
        low, high = index.search(self.symbols)
        n = high - low
        phrase = np.repeat(np.arange(len(n)), n)
        rows = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[phrase]
        first = word[index.locate(rows)]
        last = first + self.lengths[phrase]
        document = np.searchsorted(bounds, first, "right") - 1
        order = np.lexsort((first, document))
        for i in np.split(order, np.flatnonzero(np.diff(document[order])) + 1) if len(order) else []:
            d = int(document[i[0]])
            spans: list[list[int]] = []
            for a, b in zip(first[i].tolist(), last[i].tolist(), strict=True):
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = max(b, spans[-1][1])
                else:
                    spans.append([a, b])
            places = lambda byte: len(data[offsets[d]:byte].tobytes().decode())
            out[d]["spans"] = [{
                "start": places(starts[a]), "end": places(ends[b - 1]),
                "first_word": a - int(bounds[d]), "last_word": b - int(bounds[d])} for a, b in spans]
            out[d]["items"] = sorted({item for p in np.unique(phrase[i]) for item in self.items[p]})
        return out


def benchmark_phrases(items: DataFrame, size: int = 10, item: str = "item_id", text: str = "text") -> list[Phrases]:
    """Phrases of the benchmark in parts of about ``PART_BYTES`` of text, each small enough to send to every task."""
    rows = items.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / PART_BYTES))
    split = [rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k).collect() for k in range(parts)]
    return [Phrases([r["item"] for r in part], [r["text"] for r in part], size) for part in split]


def contamination_columns(spark: SparkSession, benchmark: list[Phrases], text: str = "text") -> list[Column]:
    """One struct column for each part of the benchmark."""
    ship_package(spark)
    kind = pa.struct([
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "end", "first_word", "last_word")]))),
        ("items", pa.list_(pa.string()))])

    def search(part: Phrases) -> Column:
        shared = spark.sparkContext.broadcast(part)

        @F.arrow_udf(FOUND)
        def find(column: pa.Array) -> pa.Array:
            return pa.array(shared.value.find(column), kind)

        return find(F.col(text))

    return [search(part) for part in benchmark]


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text", size: int = 10) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside benchmark phrases), ``hit_items`` and ``spans`` to remove.

    Words are digits, letters without case and characters beyond ASCII.  A text
    that is null or has no words has no hits.  Spans give code points (start,
    end) and words (first_word, last_word), ends exclusive, without overlaps
    within a part of the benchmark.
    """
    found = contamination_columns(docs.sparkSession, benchmark_phrases(items, size), text)
    names = [f"_part{k}" for k in range(len(found))]
    out = docs.withColumns(dict(zip(names, found, strict=True)))
    spans = F.sort_array(F.concat(*[F.transform(F.col(n)["spans"], lambda s: F.struct(
        s["first_word"].alias("first_word"), s["last_word"].alias("last_word"), s["start"].alias("start"), s["end"].alias("end")))
        for n in names]))
    zero = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("to"))
    cover = lambda total, s: F.struct(
        (total["hit"] + F.greatest(s["last_word"] - F.greatest(total["to"], s["first_word"]), F.lit(0))).alias("hit"),
        F.greatest(total["to"], s["last_word"]).alias("to"))
    return out.withColumns({
        "n_words": F.col(names[0])["n_words"],
        "hit_items": F.sort_array(F.array_distinct(F.concat(*[F.col(n)["items"] for n in names]))),
        "spans": spans,
    }).withColumn("n_hit", F.aggregate("spans", zero, cover, lambda total: total["hit"])).drop(*names)


def document_contamination(spark: SparkSession, lake: str) -> DataFrame:
    """How much of every document lies inside phrases of the benchmark, and of which items."""
    docs = spark.read.parquet(f"{lake}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{lake}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")
