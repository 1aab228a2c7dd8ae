"""Quality rules: one table of thresholds, compiled into one Spark projection.

Every measure is a built-in Spark expression over the whole text, so the job
runs without Python in the tasks and without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

#: Very common words, by language.
STOP_WORDS = {
    "en": ("a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "have", "in", "is", "it", "not", "of", "on",
           "or", "that", "the", "this", "to", "was", "with"),
    "de": ("auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich",
           "und", "von", "zu"),
    "fr": ("au", "dans", "de", "du", "elle", "en", "est", "et", "il", "la", "le", "les", "ou", "par", "pas", "pour",
           "que", "qui", "sur", "un", "une"),
    "es": ("como", "con", "del", "el", "ella", "es", "las", "los", "no", "para", "por", "se", "su", "una", "y"),
}


@dataclass(frozen=True)
class Rule:
    """A text passes while ``measure`` (a SQL expression) lies within the bounds."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: A text must pass every rule.  Measures may use the columns that ``measure_text`` adds.
RULES = (
    Rule("words_length", "word_chars / n_words", least=2, most=20),
    Rule("symbols_per_word", "n_symbols / n_words", most=0.3),
    Rule("stop_word_ratio", "n_stop_words / n_words", least=0.02),
    Rule("repeated_line_ratio", "n_dup_lines / n_lines", most=0.3),
    Rule("repeated_word_ratio", "n_repeat_words / n_words", most=0.3),
)


def _swap(text: Column, characters: str, to: str) -> Column:
    """Replace each of a few characters; plain replaces are faster than a pattern."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(to))
    return text


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """One column: the names of the rules that a row breaks."""
    broken = []
    for rule in rules:
        value = F.expr(rule.measure)
        outside = F.lit(False)
        if rule.least is not None:
            outside = outside | (value < rule.least)
        if rule.most is not None:
            outside = outside | (value > rule.most)
        broken.append(F.when(outside, F.lit(rule.name)))
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def measure_text(docs: DataFrame, text: str = "text", window: int = 8, lang: str | None = None) -> DataFrame:
    """Add word, symbol, stop-word and line counts of each whole text.

    Added: ``n_words``, ``word_chars``, ``n_symbols``, ``n_stop_words``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    line) and ``n_repeat_words`` (words inside runs of ``window`` words, an even
    number, that the text holds twice or more).  A null or empty text counts 0
    of each.  Columns of ``docs`` with these names are replaced.  ``lang`` names
    a column with the texts' languages, where known: stop words of a language
    without a list are not counted but null, which breaks no rule.
    """
    words, lines, fours = F.col("_words"), F.col("_lines"), F.col("_fours")
    half = window // 2
    written = [form for group in STOP_WORDS.values() for word in group for form in (word, word.capitalize(), word.upper())]
    out = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    out = out.withColumn("_words", F.array_remove(F.split(_swap(F.col("_text"), SPACE[1:], " "), " ", -1), ""))
    out = out.withColumn("_lines", F.filter(F.split("_text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    # Hashes of runs of half a window.  If all differ, so do the whole windows, and the rest is left out.
    hashes = F.col("_hashes")
    out = out.withColumn("_hashes", F.transform(words, lambda x: F.xxhash64(x)))
    out = out.withColumn("_fours", F.slice(
        F.transform(hashes, lambda x, i: F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, half)])),
        1, F.greatest(F.size(hashes) - (half - 1), F.lit(0))))
    left = F.greatest(F.size(fours) - half, F.lit(0))
    out = out.withColumn("_runs", F.when(
        F.size(F.array_distinct(fours)) < F.size(fours),
        F.zip_with(F.slice(fours, 1, left), F.slice(fours, half + 1, left), lambda x, y: F.xxhash64(x, y))))
    # Places of windows that occur twice or more: neighbours once sorted by hash.
    out = out.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_runs")) < F.size("_runs"),
        F.sort_array(F.transform("_runs", lambda x, i: F.struct(x.alias("h"), i.alias("i"))))))
    ordered = F.col("_sorted")
    same = lambda x, i: F.coalesce(F.get(ordered, i)["h"] == x["h"], F.lit(False))
    out = out.withColumn("_places", F.sort_array(F.transform(
        F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])))
    places = F.col("_places")
    covered = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(window)), F.lit(window)))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.array_join(words, "")),
        "n_symbols": F.char_length("_text") - F.char_length(_swap(F.col("_text"), SYMBOLS, "")),
        "n_stop_words": F.size(F.filter(words, lambda x: x.isin(*written))),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda total, x: total + x), F.lit(0)),
    }
    if lang is not None:
        counts["n_stop_words"] = F.when(F.coalesce(F.col(lang).isin(*STOP_WORDS), F.lit(True)), counts["n_stop_words"])
    out = out.withColumns({name: value.cast("long") for name, value in counts.items()})
    return out.drop("_text", "_words", "_lines", "_hashes", "_fours", "_runs", "_sorted", "_places")


def judge_quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, lang: str | None = None) -> DataFrame:
    """Add the counts of ``measure_text``, ``base_failed``, ``broken_rules`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of words in repeated
    runs.  ``kept``: not so, and no rule of the table broken.
    """
    out = measure_text(docs, text, lang=lang)
    out = out.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    out = out.withColumn("broken_rules", F.when(F.col("n_words") > 0, compile_rules(rules)).otherwise(
        F.array().cast("array<string>")))
    return out.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))


def document_quality(spark: SparkSession, lake: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = spark.read.parquet(f"{lake}/documents.parquet")
    return judge_quality(docs.select("doc_id", "text", "lang"), lang="lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "broken_rules")
