"""Personal data in texts: patterns of the data itself, then patterns of its surroundings.

The first kind finds well-formed e-mail and IP addresses, card and phone
numbers.  These seed the second: words beside many seeds of one kind, and
beside little else, are trusted as its context, and identifiers in trusted
contexts join the seeds for the next round.  Everything is built-in Spark
expressions, joins and sums; no Python runs in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.storage import store

#: Each match starts where a run of its characters starts, or where the match before it ended (\\G), and
#: never gives back what it took: one pass over the text, whatever it holds.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What may turn out to be an identifier: up to eight groups of digits with spaces and brackets, or a word with a digit
#: or a sign inside.  Both end before closing signs, and any text is read in one pass.
IDENTIFIER = (
    r"(?<![^\s,;:\"'(\[])(?:(?=[(\[]?[0-9][0-9()\[\]\x20./-]{3})[(\[]?[0-9]{2,}+(?:[)\]]?[\x20./-]?[(\[]?[0-9]{2,}+){0,7}+"
    r"(?=[.!?()\[\]]*+(?:[\s,;:\"']|$))"
    r"|(?=[^\s,;:\"'()\[\]])(?=[^\s,;:\"']*?(?:[0-9]|[^\s,;:\"'][(\[@_.+=/-][^\s,;:\"'().!?\[\]]))"
    r"[^\s,;:\"'()\[\]][^\s,;:\"']{3,}[^\s,;:\"'()\[\].!?](?=[.!?()\[\]]*+(?:[\s,;:\"']|$)))")
PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CONTEXT = 40

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def _passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.split(F.reverse(digits), ""), lambda x, i: doubled(F.coalesce(x.try_cast("int"), F.lit(0)), i))
    return F.aggregate(values, F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{PART}(?:\.{PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & _passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _places(kind: str, values: Column, gaps: Column) -> Column:
    """Spans of a pattern's matches: what lies before each is the text between matches."""
    sizes = F.transform(values, lambda v, i: F.struct(
        F.char_length(F.get(gaps, i)).cast("long").alias("gap"), F.char_length(v).cast("long").alias("size"), _valid(kind, v).alias("valid")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(total: Column, x: Column) -> Column:
        begin = total["at"] + x["gap"]
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), (begin + x["size"]).alias("end"))
        return F.struct((begin + x["size"]).alias("at"), F.when(
            x["valid"], F.concat(total["spans"], F.array(span))).otherwise(total["spans"]).alias("spans"))

    return F.coalesce(F.aggregate(sizes, start, step, lambda total: total["spans"]), F.array().cast(SPANS))


def find_patterns(docs: DataFrame, patterns: dict[str, str], text: str = "text", into: str = "spans") -> DataFrame:
    """Add an array of (kind, start, end) in code points: by kind as listed, then by start; empty for a null text."""
    out = docs.withColumns({f"_{k}": F.regexp_extract_all(text, F.lit(p), F.lit(0)) for k, p in patterns.items()})
    out = out.withColumns({f"_{k}_gaps": F.when(F.size(f"_{k}") > 0, F.split(text, p, -1)) for k, p in patterns.items()})
    out = out.withColumn(into, F.concat(*[_places(k, F.col(f"_{k}"), F.col(f"_{k}_gaps")) for k in patterns]))
    return out.drop(*[f"_{k}{end}" for k in patterns for end in ("", "_gaps")])


def learn_contexts(occurrences: DataFrame, rounds: int = 2, seeds: int = 5, trust: float = 0.8) -> DataFrame:
    """Kinds of unknown identifiers, by the words around them.

    ``occurrences``: rows (value, kind or null, before, after), the last two the
    words beside it or empty.  The word before, the word after and the pair of
    both are a context each.  A context's trust in a kind is the share of its
    occurrences that are of this kind; it needs at least ``seeds`` different
    values.  A word after must also have been seen with as many different words
    before, as else the word before may be what tells.  A value takes a kind if one of the
    three gives it ``trust`` on average over its occurrences.  Returns (value, kind).
    """
    context = lambda side, word, other: F.struct(F.lit(side).alias("side"), word.alias("context"), other.alias("other"))
    before, after = F.col("before"), F.col("after")
    both = F.when((before != "") & (after != ""), F.concat_ws(" ", before, after)).otherwise("")
    sides = F.array(context("before", before, F.lit("")), context("after", after, before), context("both", both, F.lit("")))
    beside = occurrences.select("value", "kind", F.explode(F.filter(sides, lambda c: c["context"] != "")).alias("c")).select("value", "kind", "c.*")
    on = ["side", "context"]
    totals = beside.groupBy(on).agg(F.count("*").alias("total"))
    known = beside.where(F.col("kind").isNotNull()).select(*on, "other", "kind", "value")
    unknown = beside.where(F.col("kind").isNull()).select(*on, "other", "value")
    places = occurrences.where(F.col("kind").isNull()).groupBy("value").agg(F.count("*").alias("places"))
    found = None
    for _ in range(rounds):
        trusted = known.groupBy(*on, "kind").agg(
            F.count("*").alias("n"), F.approx_count_distinct("value").alias("values"), F.approx_count_distinct("other").alias("others"))
        trusted = trusted.where((F.col("values") >= seeds) & ((F.col("side") != "after") | (F.col("others") >= seeds))).join(totals, on).select(
            *on, "kind", (F.col("n") / F.col("total")).alias("trust")).where(F.col("trust") >= trust)
        scored = unknown.join(trusted, on).groupBy("value", "kind", "side").agg(F.sum("trust").alias("score")).join(places, "value")
        found = store(scored.where(F.col("score") >= trust * F.col("places")).groupBy("value").agg(
            F.max(F.struct("score", "kind"))["kind"].alias("kind")))
        known = known.unionByName(unknown.join(found, "value").select(*on, "other", "kind", "value"))
    return found


def find_personal_data(docs: DataFrame, text: str = "text", rounds: int = 2) -> DataFrame:
    """Add ``spans`` (found by pattern) and ``more_spans`` (found by context) to each row of ``docs``.

    Spans are (kind, start, end) in code points, ends exclusive.  A null or
    empty text has none.  Spans by context do not overlap those by pattern.
    """
    found = find_patterns(docs, PATTERNS, text)
    found = find_patterns(found, {"identifier": IDENTIFIER}, text, "_others")
    clear = lambda o: ~F.exists("spans", lambda s: (s["start"] < o["end"]) & (o["start"] < s["end"]))
    spans = F.concat("spans", F.filter("_others", clear))
    word = lambda part, pattern: F.lower(F.regexp_extract(part, pattern, 1))

    def around(s: Column) -> Column:
        start = F.greatest(s["start"] - CONTEXT, F.lit(0)).cast("int")
        before = F.substring(F.col(text), start + 1, s["start"].cast("int") - start)
        after = F.substring(F.col(text), s["end"].cast("int") + 1, F.lit(CONTEXT))
        return F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            F.substring(F.col(text), s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")).alias("value"),
            word(before, r"([^\s]++)\s*$").alias("before"), word(after, r"^\s*([^\s]++)").alias("after"))

    kept = store(found.withColumn("_seen", F.transform(spans, around)).withColumn(
        "_row", F.monotonically_increasing_id()).drop(text, "_others"))
    seen = kept.select("_row", F.explode("_seen").alias("s")).select("_row", "s.*").withColumn(
        "kind", F.when(F.col("kind") != "identifier", F.col("kind")))
    kinds = learn_contexts(seen.select("value", "kind", "before", "after"), rounds)
    more = seen.where(F.col("kind").isNull()).drop("kind").join(kinds, "value").groupBy("_row").agg(
        F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("_more"))
    return kept.join(more, "_row", "left").withColumn(
        "more_spans", F.coalesce("_more", F.array().cast(SPANS))).drop("_row", "_seen", "_more")


def document_personal_data(spark: SparkSession, lake: str) -> DataFrame:
    """Personal data of every document: counts and digest of that found by pattern, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{lake}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    write = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter(F.concat("spans", "more_spans"), lambda s: s["kind"] == kind)
    every = F.concat(*[F.sort_array(of_kind(kind)) for kind in PATTERNS])
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(write(F.col("spans")), 256).alias("base_sha256"), write(every).alias("spans"))
