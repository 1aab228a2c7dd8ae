"""Ranked search by shared terms, with hashed max-sketches of the documents.

A term's part in a score grows with its occurrences.  So each document folds
its terms by hash into coordinates that keep the greatest number of
occurrences, and looking an item's terms up there gives a bound that its score
cannot exceed.  Documents are scored exactly in descending order of their
bounds, until no other can reach the last place of the ranking.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.storage import size_checked, store
from cinelake.llm.words import ALPHANUMERIC, find_words, mix, text_buffer, text_runs, words_per_text
from cinelake.session import ship_package

#: A term's coordinate is the first 24 bits of its hash.  Few documents hold two terms that share one.
COORDINATE = np.uint64(40)

#: Occurrences are kept up to this number, which stands for any greater one.
MOST_KEPT = 255

#: Items looked up in one pass over the sketches.
ITEMS_A_PASS = 500

#: For each value of the first 22 bits of a hash, one bit tells whether any item has such a term.
ASKED_BITS = 22

_SKETCHES = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("text_id", pa.int64()), ("sketch", pa.binary()), ("term", pa.int64()), ("df", pa.int64())])
_BOUNDS = pa.schema([("item", pa.int32()), ("bound", pa.int64()), ("text_id", pa.int64()), ("doc_id", pa.int64())])


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination starts in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = functools.reduce(np.logical_or, [x[1:] != x[:-1] for x in columns])
    return np.flatnonzero(new)


def text_terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: text number, hash and occurrences of each distinct term, sorted, and every text's length in terms."""
    for data, offsets in text_runs(column):
        starts, _, hashes = find_words(data, offsets, ALPHANUMERIC)
        lengths = np.diff(words_per_text(starts, offsets))
        text = np.repeat(np.arange(len(lengths)), lengths)
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        first = _firsts(text, hashes)
        yield text[first], hashes[first], np.diff(np.append(first, len(text))), lengths


def _text_ids(text: np.ndarray, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
    """A hash of each text's terms and their occurrences: texts that share it have equal scores."""
    return mix(np.add.reduceat(mix(terms + mix(times.astype(np.uint64))), _firsts(text))).view(np.int64) if len(text) else np.zeros(0, np.int64)


def _sketches(text: np.ndarray, terms: np.ndarray, times: np.ndarray) -> pa.Array:
    """Each text's sketch: its filled coordinates in order, 24 bits each, with 8 bits of the greatest number of occurrences."""
    at = terms >> COORDINATE
    first = _firsts(text, at)
    most = np.minimum(np.maximum.reduceat(times, first), MOST_KEPT)
    filled = (at[first] << np.uint64(8) | most.astype(np.uint64)).astype(np.uint32)
    edges = np.append(_firsts(text[first]), len(first)) * 4
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(filled)])


def _index(asked: bytes):
    """Sketches of the documents that have terms, and in how many of them each asked term occurs."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(np.frombuffer(asked, np.uint8)).astype(bool)
        counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            ids, row = batch.column("doc_id"), 0
            for text, terms, times, lengths in text_terms(batch.column("text")):
                filled = np.flatnonzero(lengths)
                if len(filled):
                    columns = [ids.take(pa.array(filled + row)), pa.array(lengths[filled]), pa.array(_text_ids(text, terms, times)), _sketches(text, terms, times)]
                    yield pa.RecordBatch.from_arrays([*columns, *(pa.nulls(len(filled), pa.int64()) for _ in range(2))], schema=_SKETCHES)
                row += len(lengths)
                found = terms[wanted[terms >> np.uint64(64 - ASKED_BITS)]]
                both, to = np.unique(np.concatenate([counts[0], found]), return_inverse=True)
                counts = both, np.bincount(to, np.concatenate([counts[1], np.ones(len(found))]), len(both)).astype(np.int64)
        none = [pa.nulls(len(counts[0]), x.type) for x in list(_SKETCHES)[:4]]
        yield pa.RecordBatch.from_arrays([*none, pa.array(counts[0].view(np.int64)), pa.array(counts[1])], schema=_SKETCHES)

    return index


class _Items:
    """Terms of some items as a matrix of weights, to score many documents at once."""

    def __init__(self, rows: pa.Table, documents: int, terms: int) -> None:
        self.item, self.weight = rows["item"].to_numpy(), rows["weight"].to_numpy()
        self.term = rows["term"].to_numpy().view(np.uint64)
        self.documents, self.terms = documents, terms

    def scorer(self, shift: np.uint64):
        """A function that scores texts by terms' hashes, without their last ``shift`` bits.

        It takes text number, hash and occurrences of each term and the texts'
        lengths, and returns a row of scores for each text.  Scores are whole
        numbers below 2^53, so sums of doubles are exact.
        """
        keys, at = np.unique(self.term >> shift, return_inverse=True)
        weights = np.zeros((len(keys), int(self.item.max()) + 1))
        np.add.at(weights, (at, self.item), self.weight)

        def score(text: np.ndarray, terms: np.ndarray, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(keys, terms), len(keys) - 1)
            known = np.flatnonzero(keys[at] == terms)
            text, at, times = text[known], at[known], times[known].astype(np.int64)
            size = 50 + 50 * lengths * self.documents // self.terms
            part = np.where(times < np.iinfo(np.int32).max, 1_000_000_000 * times // (1000 * times + 20 * size[text]), 1_000_000)
            matrix = np.zeros((len(lengths), len(keys)))
            matrix[text, at] = part
            return matrix @ weights

        return score


def _best(rows: list[np.ndarray], most: int) -> list[np.ndarray]:
    """Of (item, bound, text_id, doc_id), each item's ``most`` highest bounds; of equal texts the smallest doc_id stands for all."""
    item, bound, text, doc = rows
    order = np.lexsort((doc, text, item))
    rows = [x[order] for x in rows]
    item, bound, text, doc = rows = [x[_firsts(rows[0], rows[2])] for x in rows]
    order = np.lexsort((doc, -bound, item))
    item = item[order]
    first = _firsts(item)
    place = np.arange(len(item)) - np.repeat(first, np.diff(np.append(first, len(item))))
    return [x[order[place < most]] for x in rows]


def _bounds(items: _Items, most: int):
    """Of one task's sketches, each item's documents with the highest bounds."""
    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = items.scorer(COORDINATE)
        least = np.ones(int(items.item.max()) + 1)
        held, waiting = [np.zeros(0, np.int64)] * 4, []
        for batch in batches:
            for lo in range(0, len(batch), 256):
                part = batch.slice(lo, 256)
                data, offsets = text_buffer(part.column("sketch"))
                filled, counts = np.frombuffer(data.tobytes(), np.uint32), np.diff(offsets) // 4
                times = (filled & np.uint32(255)).astype(np.int64)
                times[times == MOST_KEPT] = np.iinfo(np.int32).max
                found = score(np.repeat(np.arange(len(part)), counts), (filled >> np.uint32(8)).astype(np.uint64), times, part.column("n").to_numpy())
                doc, item = np.nonzero(found >= least)
                waiting.append([item, found[doc, item].astype(np.int64), part.column("text_id").to_numpy()[doc], part.column("doc_id").to_numpy()[doc]])
                if sum(len(x[0]) for x in waiting) > max(100_000, 2 * len(held[0])):
                    held, waiting = _best([np.concatenate(x) for x in zip(held, *waiting, strict=True)], most), []
                    full = np.bincount(held[0], minlength=len(least)) == most
                    last = np.searchsorted(held[0], np.arange(len(least)), "right") - 1
                    least[full] = held[1][last[full]]
        held = _best([np.concatenate(x) for x in zip(held, *waiting, strict=True)], most)
        yield pa.RecordBatch.from_arrays([pa.array(x, y.type) for x, y in zip(held, _BOUNDS, strict=True)], schema=_BOUNDS)

    return bounds


def _exact(items: _Items):
    """Exact scores of a text for the items asked for."""
    @F.arrow_udf("struct<text_id:bigint,scores:array<bigint>>")
    def exact(column: pa.Array, asked: pa.Array) -> pa.Array:
        score, ids, scores, row = items.scorer(np.uint64(0)), [], [], 0
        for text, terms, times, lengths in text_terms(column):
            known = iter(_text_ids(text, terms, times).tolist())
            edges = np.searchsorted(text, np.arange(len(lengths) + 1))
            for i, n in enumerate(lengths):
                part = slice(edges[i], edges[i + 1])
                found = score(text[part] - i, terms[part], times[part], lengths[i:i + 1])[0]
                ids.append(next(known) if n else None)
                scores.append(found[asked[row].values.to_numpy(zero_copy_only=False)].astype(np.int64))
                row += 1
        return pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(scores, pa.list_(pa.int64()))], ["text_id", "scores"])

    return exact


def _ranked(items: _Items, docs: DataFrame, sketches: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of each item, by number: rows (item, doc_id, score)."""
    spark, most, done = docs.sparkSession, 4 * k, []
    while len(items.item):
        order = Window.partitionBy("item").orderBy(F.desc("bound"), "doc_id")
        taken = sketches.select("doc_id", "n", "text_id", "sketch").mapInArrow(_bounds(items, most), "item int, bound long, text_id long, doc_id long")
        taken = taken.groupBy("item", "text_id", "bound").agg(F.min("doc_id").alias("doc_id"))
        taken = store(taken.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most))
        asked = store(taken.groupBy("doc_id").agg(F.collect_list("item").alias("items")))
        scored = docs.join(size_checked(asked), "doc_id").withColumn("s", _exact(items)("text", "items"))
        scored = store(scored.select("doc_id", "s.text_id", F.explode(F.arrays_zip(F.col("items").alias("item"), F.col("s.scores").alias("score"))).alias("x")).select(
            "x.item", "x.score", "text_id", "doc_id").where("score > 0"))

        # An item is finished if all its documents are taken, or the last bound taken is below the last place of the ranking.
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        best = scored.groupBy("item", "text_id", "score").agg(F.min("doc_id").alias("doc_id")).withColumn("place", place).where(F.col("place") <= k)
        last = taken.where(F.col("place") == most).select("item", F.struct("bound", -F.col("doc_id")).alias("next"))
        reached = best.where(F.col("place") == k).select("item", F.struct("score", -F.col("doc_id")).alias("last"))
        more = last.join(reached, "item", "left").where("last is null or next > last").select("item")
        more = np.array([r["item"] for r in more.collect()], np.int32)
        done.append(best.where(~F.col("item").isin(more.tolist())))
        keep = np.isin(items.item, more)
        items.item, items.term, items.weight = items.item[keep], items.term[keep], items.weight[keep]
        most *= 8
    best = functools.reduce(DataFrame.unionByName, done) if done else spark.createDataFrame([], "item int, text_id long, score long, doc_id long")

    # Equal texts have equal scores: the smallest doc_ids of each are enough.
    texts = size_checked(store(best.select("text_id").distinct()))
    alike = sketches.select("text_id", "doc_id").join(texts, "text_id", "left_semi").distinct()
    alike = alike.withColumn("place", F.row_number().over(Window.partitionBy("text_id").orderBy("doc_id"))).where(F.col("place") <= k)
    return best.select("item", "text_id", "score").join(alike.drop("place"), "text_id").groupBy("item", "doc_id").agg(F.max("score").alias("score"))


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents (doc_id, text) of each item (item_id, text): rows (item_id, rank, doc_id, score).

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z in
    small letters.  Rare terms weigh more; repeats count less and less, the less
    the longer the document is against the average.  Of equal scores the smaller
    doc_id ranks first.  Only documents that score above 0 are returned.

    Texts of rows that share an item_id are taken as one.  A document whose
    doc_id occurs with several texts counts once for each and ranks by the best.
    Documents without a doc_id are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text").where("doc_id is not null")

    @F.arrow_udf("array<bigint>")
    def terms(column: pa.Array) -> pa.Array:
        found = []
        for text, term, _, lengths in text_terms(column):
            found += np.split(term.view(np.int64), np.searchsorted(text, np.arange(1, len(lengths))))
        return pa.array(found, pa.list_(pa.int64()))

    wanted = store(items.select(F.struct("item_id").alias("id"), F.explode(terms("text")).alias("term")).distinct())
    asked = np.zeros(1 << ASKED_BITS, bool)
    asked[wanted.select(F.shiftrightunsigned("term", 64 - ASKED_BITS).alias("at")).distinct().toArrow()["at"].to_numpy()] = True
    index = store(docs.mapInArrow(_index(np.packbits(asked).tobytes()), "doc_id long, n long, text_id long, sketch binary, term long, df long"))
    sketches = index.where("n is not null")
    n_docs, n_terms = sketches.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    df = index.where("term is not null").groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1))).alias("weight")
    wanted = wanted.join(df, "term").select("id", "term", weight).where("weight > 0")
    passes = max(1, -(-items.select("item_id").distinct().count() // ITEMS_A_PASS))
    wanted = store(wanted.withColumn("pass", F.pmod(F.xxhash64("id"), F.lit(passes))))

    found = [spark.createDataFrame([], "id struct<item_id:bigint>, doc_id long, score long")]
    for number in range(passes):
        ids = wanted.where(F.col("pass") == number)
        names = store(ids.select("id").distinct().withColumn("item", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("id")) - 1))
        rows = ids.join(F.broadcast(names), "id").select("item", "term", "weight").toArrow()
        best = _ranked(_Items(rows, n_docs, n_terms), docs, sketches, k)
        found.append(best.join(F.broadcast(names), "item").select("id", "doc_id", "score"))
    best = functools.reduce(DataFrame.unionByName, found[1:])
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("id.item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, lake: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{lake}/documents.parquet"), spark.read.parquet(f"{lake}/benchmark.parquet"))
