"""Secrets in texts: key patterns, and strings that a tokenizer finds hard.

A vocabulary learned from text covers words and names with few tokens, while
random strings fall apart into tokens of one or two characters.  A long word
with few characters a token is therefore a likely key or password.  Letters of one
case without digits or signs count as a word, however they are mixed.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.tokenizer import load_encoding, share_vocabulary, vocabulary_path
from cinelake.session import ship_package

ASSIGN = re.compile(
    r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
    r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # the whole of a run of hex digits, as each match starts a run
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: Random by nature but public: digests by their usual lengths, UUIDs, dates and plain numbers.
KNOWN = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{56}|[0-9A-F]{64}|[0-9A-F]{96}|[0-9A-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9_/=+-]+)")
#: Names in code and paths: words, each with a number at most, joined by signs or capitals.
IDENTIFIER = re.compile(
    r"[_/=+-]*+(?:[A-Z]?+[a-z]{2,}+[0-9]{0,4}+[_/=+-]*+|[A-Z]{2,}+[0-9]{0,4}+[_/=+-]++)*+(?:[A-Z]{2,}+[0-9]{0,4}+)?+")

Span = tuple[str, int, int]


def pattern_secrets(text: str) -> list[Span]:
    """Spans (kind, start, end) of assignments, access keys and long hex strings, by start."""
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def random_strings(text: str, encode, most_per_token: float = 2.0) -> list[Span]:
    """Spans of long words with at most so many characters a token, without known digests and identifiers."""
    spans = []
    for m in CANDIDATE.finditer(text):
        word = m.group()
        if KNOWN.fullmatch(word) or IDENTIFIER.fullmatch(word):
            continue
        if len(word) <= most_per_token * len(encode(word)):
            spans.append(("random", m.start(), m.end()))
    return spans


def write_spans(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secrets(text: str, encode, most_per_token: float = 2.0) -> list[Span]:
    """All spans of a text by start; ``random`` ones that touch one found by a pattern are left out, as that one stays."""
    base = pattern_secrets(text)
    more = [s for s in random_strings(text, encode, most_per_token) if not any(b[1] < s[2] and s[1] < b[2] for b in base)]
    return sorted(base + more, key=lambda s: (s[1], KINDS.index(s[0])))


def cut_spans(text: str, spans: list[Span], mark: str) -> str:
    """The text with each run of overlapping spans replaced by ``mark``."""
    at, parts = 0, []
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secrets_column(spark: SparkSession, vocabulary: str, text: str = "text", most_per_token: float = 2.0) -> Column:
    """An array column of (kind, start, end): every secret of the whole text, in code points, by start.

    Null and empty texts have none.
    """
    ship_package(spark)
    shared = share_vocabulary(spark, vocabulary)

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def find(column: pa.Array) -> pa.Array:
        encode, found = load_encoding(shared.value).encode_ordinary, []
        for value in column:
            spans = find_secrets(value.as_py() or "", encode, most_per_token)
            found.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return find(F.col(text))


def redacted_column(
    spark: SparkSession, vocabulary: str, text: str = "text", mark: str = "<secret>", most_per_token: float = 2.0
) -> Column:
    """The text with its secrets replaced by ``mark``; null stays null."""
    ship_package(spark)
    shared = share_vocabulary(spark, vocabulary)

    @F.arrow_udf("string")
    def clean(column: pa.Array) -> pa.Array:
        encode = load_encoding(shared.value).encode_ordinary
        return pa.array([x and cut_spans(x, find_secrets(x, encode, most_per_token), mark) for x in (v.as_py() for v in column)], pa.string())

    return clean(F.col(text))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, lake: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Secrets of every document: counts and digest of those found by pattern, and all spans."""
    docs = spark.read.parquet(f"{lake}/documents.parquet")
    spans = secrets_column(spark, vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    found = docs.select("doc_id", spans.alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"))
