"""Score texts by how likely a language model, learned from the corpus, finds them.

Two scores: single words with one added to each count, and an n-gram model over
words.  The n-grams of all texts are dealt into parts by their context.  Each
part counts those it learns from, keeps them as an n-gram trie, and looks up the
n-grams of every text in it.  So the model grows with the corpus, and no task
needs more of it than one part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.ngram_trie import NgramTrie
from cinelake.llm.storage import store
from cinelake.llm.words import NOT_SPACE, find_words, mix, text_buffer, words_per_text
from cinelake.session import ship_package

ORDER = 3
#: Bits of a word's symbol in an n-gram: ``ORDER`` symbols fit one integer.
BITS = 21
#: Symbols from here on are shared by rare words; 0 marks a text's bounds, the others are one frequent word each.
RARE = 1 << 17
#: Words that make up over 1/HEAD of all tokens go to every task: fewer than HEAD of them exist.
HEAD = RARE
#: About so many n-grams make a part.
PART = 1 << 21

_SUMS = pa.schema([
    ("batch", pa.int64()), ("text", pa.list_(pa.int32())), ("size", pa.list_(pa.int32())), ("known", pa.list_(pa.int32())),
    ("base", pa.list_(pa.float64())), ("score", pa.list_(pa.float32())), ("key", pa.list_(pa.binary()))])
_SUMS_DDL = ("batch long, text array<int>, size array<int>, known array<int>, base array<double>, score array<float>, "
             "key array<binary>")
_GRAMS = pa.schema([("part", pa.int32()), ("learn", pa.bool_()), ("code", pa.list_(pa.int64())), *_SUMS])


def count_corpus(texts: DataFrame) -> DataFrame:
    """Rows (kind, key, n): how often each word (by hash) and a text's end occur where ``learn`` is true, and all tokens."""
    schema = pa.schema([("kind", pa.string()), ("key", pa.int64()), ("n", pa.int64())])

    def rows(kind: str, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([kind] * len(keys)), pa.array(keys), pa.array(counts.astype(np.int64))], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            starts, _, hashes = find_words(data, offsets, NOT_SPACE)
            learn = batch.column(1).to_numpy(zero_copy_only=False)
            used = np.repeat(learn, np.diff(words_per_text(starts, offsets)))
            yield rows("word", *np.unique(hashes[used].view(np.int64), return_counts=True))
            yield rows("end", np.zeros(1, np.int64), np.array([learn.sum()]))
            yield rows("all", np.zeros(1, np.int64), np.array([len(hashes) + len(learn)]))

    return texts.select("text", "learn").mapInArrow(count, "kind string, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def rare_symbols(hashes: np.ndarray) -> np.ndarray:
    return RARE + (hashes.view(np.uint64) % np.uint64((1 << BITS) - RARE)).astype(np.int64)


def ngram_codes(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Code of the last ``ORDER`` symbols up to each word and each text's end; text i has symbols bounds[i] to bounds[i + 1]."""
    texts = np.arange(len(bounds) - 1)
    line = np.zeros(len(symbols) + ORDER * len(texts), np.int64)  # ORDER - 1 bounds before each text, one after it
    text = np.repeat(texts, np.diff(bounds))
    line[np.arange(len(symbols)) + ORDER * text + ORDER - 1] = symbols
    text = np.repeat(texts, np.diff(bounds) + 1)
    at = np.arange(len(text)) + (ORDER - 1) * (text + 1)
    codes = np.zeros(len(at), np.int64)
    for k in range(ORDER - 1, -1, -1):
        codes = (codes << BITS) | line[at - k]
    return codes


def _deal(part: np.ndarray, text: np.ndarray, codes: np.ndarray, learn: np.ndarray, batch: int) -> Iterator[pa.RecordBatch]:
    """Codes with the texts they are from, a row for each part and for what is learned from or not."""
    group = part * 2 + learn[text]
    order = np.argsort(group, kind="stable")
    group, text, codes = group[order], text[order], codes[order]
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    for lo, hi in zip(edges[:-1], edges[1:], strict=True):
        texts, sizes = np.unique(text[lo:hi], return_counts=True)
        yield pa.RecordBatch.from_pylist([{
            "part": group[lo] >> 1, "learn": bool(group[lo] & 1), "code": codes[lo:hi], "batch": batch, "text": texts, "size": sizes}], _GRAMS)


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values).cast(kind))


def _word_logs(codes: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each rare word was learned, and its log probability among the words of its symbol."""
    words, at = np.unique(codes, return_inverse=True)
    n = np.bincount(at[learn], minlength=len(words))
    symbols, of = np.unique(rare_symbols(words), return_inverse=True)
    total = np.bincount(of, n + (n > 0)) + 1  # one for all words not seen
    return n[at], np.log10((n + 1) / total[of])[at]


def _score_part(parts: int):
    def score(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        if part >= 2 * parts:
            return table.select(_SUMS.names)
        codes = _flat(table, "code")
        learn = np.repeat(table["learn"].to_numpy(), pc.list_value_length(table["code"]).to_numpy())
        per_row, sizes = pc.list_value_length(table["text"]).to_numpy(), _flat(table, "size")
        text = np.repeat(np.arange(len(sizes)), sizes)
        none = pa.nulls(len(table), pa.list_(pa.int32()))
        known = base = none
        if part >= parts:
            n, logs = _word_logs(codes, learn)
            known = _lists(np.bincount(text, n > 0, len(sizes)), per_row, pa.int32())
            base = _lists(np.bincount(text, np.log10(n + 1), len(sizes)), per_row, pa.float64())
        else:
            trie = NgramTrie(*np.unique(codes[learn], return_counts=True), ORDER, BITS)
            asked, at = np.unique(codes, return_inverse=True)
            logs = trie.log10(asked)[at]
        score = _lists(np.bincount(text, logs, len(sizes)), per_row, pa.float32())
        return pa.table([table["batch"], table["text"], none, known, base.cast(_SUMS.field("base").type), score,
                         pa.nulls(len(table), pa.list_(pa.binary()))], schema=_SUMS)

    return score


def _add_up(table: pa.Table) -> pa.Table:
    """The sums of each text of one batch, from all parts."""
    own = table.filter(pc.is_valid(table["key"]))
    keys = pc.list_flatten(own["key"])
    sums = []
    for name in ("known", "base", "score"):
        some = table.filter(pc.is_valid(table[name]))
        sums.append(np.bincount(_flat(some, "text"), _flat(some, name), len(keys)))
    return pa.table({"_key": keys, "n_tokens": pc.list_flatten(own["size"]).cast(pa.int64()), "n_known": sums[0].astype(np.int64),
                     "base_score": sums[1], "score": sums[2]})


def score_texts(texts: DataFrame) -> DataFrame:
    """Scores of each text (text, learn, key) that has a key, by models of those marked ``learn``; equal keys count once."""
    ship_package(texts.sparkSession)
    counts = store(count_corpus(texts))
    total = {r["kind"]: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count(F.when(F.col("n") > 0, 1)).alias("kinds")).collect()}
    words, ends, every = ((total[k]["n"], total[k]["kinds"]) if k in total else (0, 0) for k in ("word", "end", "all"))
    n_all = words[0] + ends[0]
    head = counts.where((F.col("kind") == "word") & (F.col("n") * HEAD > n_all)).select("key", "n").orderBy("key").toPandas()
    parts = every[0] // PART + 1
    shared = texts.sparkSession.sparkContext.broadcast((head["key"].to_numpy(np.int64), head["n"].to_numpy(np.int64)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = shared.value
        heavy = np.zeros(1 << BITS, bool)  # contexts too frequent for one part are told apart by the word before, too
        heavy[0] = True
        heavy[1:len(n) + 1] = n * 8 > PART
        for number, batch in enumerate(batches):
            number += TaskContext.get().partitionId() << 32
            data, offsets = text_buffer(batch.column(0))
            learn = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            starts, _, hashes = find_words(data, offsets, NOT_SPACE)
            bounds = words_per_text(starts, offsets)
            text = np.repeat(np.arange(len(learn)), np.diff(bounds))
            hashes = hashes.view(np.int64)
            at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
            common = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
            symbols = rare_symbols(hashes)
            rare = symbols[~common]
            yield from _deal(parts + rare % parts, text[~common], hashes[~common], learn, number)
            symbols[common] = at[common] + 1
            codes = ngram_codes(symbols, bounds)
            context = codes >> BITS
            last = context & ((1 << BITS) - 1)
            part = mix(np.where(heavy[last], context, last).astype(np.uint64)) % np.uint64(parts)
            yield from _deal(part.astype(np.int64), np.repeat(np.arange(len(learn)), np.diff(bounds) + 1), codes, learn, number)
            yield pa.RecordBatch.from_pylist([{
                "part": 2 * parts + number % parts, "batch": number, "text": np.arange(len(learn)), "size": np.diff(bounds) + 1,
                "known": np.bincount(text[common], minlength=len(learn)) + (ends[0] > 0),
                "base": np.bincount(text[common], np.log10(n[at[common]] + 1), len(learn)) + np.log10(ends[0] + 1),
                "key": batch.column(2).to_pylist()}], _GRAMS)

    grams = texts.select("text", "learn", "key").mapInArrow(deal, f"part int, learn boolean, code array<long>, {_SUMS_DDL}")
    sums = grams.groupBy("part").applyInArrow(_score_part(parts), _SUMS_DDL).groupBy("batch").applyInArrow(
        _add_up, "_key binary, n_tokens long, n_known long, base_score double, score double")
    return sums.where("_key IS NOT NULL").groupBy("_key").agg(
        F.max("n_tokens").alias("n_tokens"), F.max("n_known").alias("n_known"), F.lit(n_all).cast("long").alias("train_tokens"),
        (F.max("base_score") - F.max("n_tokens") * float(np.log10(n_all + words[1] + ends[1] + 1))).alias("base_score"),
        F.max("score").alias("score"))


def _text_key() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def score_documents(docs: DataFrame, training: DataFrame | str) -> DataFrame:
    """Score each whole text of ``docs`` (doc_id, text) with models of all texts of ``training``.

    ``training`` is a table with texts, or the name of a column of ``docs`` that is
    true for those to learn from, which saves reading them twice.  Adds
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (words, one added to each count) and
    ``score`` (the n-gram model).  A null text counts as empty: its only token is
    its end.  Words are told apart by 64-bit hashes.
    """
    if isinstance(training, str):
        texts = docs.select("text", F.coalesce(F.col(training), F.lit(False)).alias("learn"), _text_key().alias("key"))
    else:
        texts = docs.select("text", F.lit(False).alias("learn"), _text_key().alias("key")).unionAll(
            training.select("text", F.lit(True), F.lit(None).cast("binary")))
    return docs.withColumn("_key", _text_key()).drop("text").join(score_texts(texts), "_key").drop("_key")


def document_scores(spark: SparkSession, lake: str) -> DataFrame:
    """Scores of every document; a seventh of the documents is never learned from."""
    docs = spark.read.parquet(f"{lake}/documents.parquet").select("doc_id", "text").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(True)))
    return score_documents(docs.withColumn("learn", ~F.col("held_out")), "learn").drop("learn")
