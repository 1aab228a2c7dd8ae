"""Language identification in two steps: the family, then the language in it.

Texts are described by counts of letter trigrams.  Linear support vector
machines tell families apart (one against the rest), then each pair of a
family's languages (one against one, by votes).  Weights are summed over every
trigram of the whole text.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.words import CUT_BYTES, text_buffer
from cinelake.session import ship_package

#: Families of closely related languages, by ISO 639-1 code.  Others are families of one.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "is", "lb", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "baltic": ("lt", "lv"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "semitic": ("ar", "he", "mt"),
}

#: Six bits for each byte: letters without case, one code for all that separates words, and bytes beyond ASCII.
_SYMBOL = np.zeros(256, np.int32)
for _b in range(256):
    if chr(_b).isascii() and chr(_b).isalpha():
        _SYMBOL[_b] = (_b | 32) - 96
    elif _b >= 128:
        _SYMBOL[_b] = 27 + (_b & 31) + (5 if _b >= 192 else 0)
TRIGRAMS = 1 << 18


def _pieces(column: pa.Array):
    """Trigram codes of a text column, a bounded piece at a time, and where each text starts in them."""
    data, offsets = text_buffer(column)
    for lo in range(0, len(data), CUT_BYTES):
        hi = min(len(data), lo + CUT_BYTES)
        s = _SYMBOL[data[lo:hi + 2]]
        if len(s) < 3:
            continue
        codes = (s[:-2] << 12) | (s[1:-1] << 6) | s[2:]
        first, last = np.searchsorted(offsets, lo, "right") - 1, np.searchsorted(offsets, lo + len(codes), "left")
        texts = np.arange(first, last)
        texts = texts[offsets[texts + 1] > offsets[texts]]
        starts = np.maximum(offsets[texts] - lo, 0)
        for back in (1, 2):  # trigrams that reach into the next text
            at = offsets[texts + 1] - lo - back
            codes[at[(at >= 0) & (at < len(codes))]] = 0
        yield codes, texts, starts


def _sums(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """For each text and model, the mean weight of the text's trigrams."""
    total = np.zeros((len(column), len(weights)))
    size = np.zeros(len(column))
    for codes, texts, starts in _pieces(column):
        np.add.at(size, texts, np.add.reduceat((codes != 0).astype(np.float64), starts))
        for k, w in enumerate(weights):
            np.add.at(total[:, k], texts, np.add.reduceat(w[codes], starts, dtype=np.float64))
    return total / np.maximum(size, 1)[:, None]


def _fit_pair(texts: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, epochs: int = 12) -> np.ndarray:
    """A linear support vector machine without a bias, by averaged subgradient steps; mean weight 1 on its own texts."""
    rng, w = np.random.default_rng(3), np.zeros(TRIGRAMS)
    mean, steps = np.zeros(TRIGRAMS), 0
    share = {s: 0.5 / max(1, (signs == s).sum()) * len(signs) for s in (-1, 1)}
    for epoch in range(epochs):
        for i in rng.permutation(len(texts)):
            at, x = texts[i]
            if signs[i] * (w[at] @ x) < 1:
                w[at] += signs[i] * share[signs[i]] * x / (1 + epoch)
        mean += w
        steps += 1
    mean /= steps
    mean[0] = 0
    margins = [abs(mean[at] @ x) / max(x.sum() / max(np.sqrt((x * x).sum()), 1e-9), 1e-9) for at, x in texts]
    return (mean / max(np.median(margins), 1e-9)).astype(np.float32)


class LanguageModel:
    """Family and pairwise classifiers over the languages seen in training."""

    def __init__(self, texts: list[str], languages: list[str]):
        vectors = []
        for text in texts:
            codes = np.concatenate([c for c, _, _ in _pieces(pa.array([text]))] or [np.zeros(0, np.int32)])
            at, n = np.unique(codes[codes != 0], return_counts=True)
            vectors.append((at, n / max(np.sqrt((n * n).sum()), 1)))
        family = {code: name for name, codes in FAMILIES.items() for code in codes}
        self.languages = sorted(set(languages))
        self.families = sorted({family.get(x, x) for x in self.languages})
        self.members = [[k for k, x in enumerate(self.languages) if family.get(x, x) == f] for f in self.families]
        own = np.array([self.families.index(family.get(x, x)) for x in languages])
        lang = np.array([self.languages.index(x) for x in languages])
        self.weights = [_fit_pair(vectors, np.where(own == k, 1, -1)) for k in range(len(self.families))]
        self.pairs = []
        for members in self.members:
            for a, b in combinations(members, 2):
                rows = np.flatnonzero((lang == a) | (lang == b))
                self.pairs.append((a, b))
                self.weights.append(_fit_pair([vectors[i] for i in rows], np.where(lang[rows] == a, 1, -1)))

    def predict(self, column: pa.Array) -> pa.StructArray:
        """Language and certainty of each text; ``und`` and 0 without a letter, or if no language was learned."""
        if not self.languages:
            return pa.StructArray.from_arrays([pa.array(["und"] * len(column), pa.string()), pa.array(np.zeros(len(column)))], ["lang", "score"])
        sums = _sums(column, self.weights)
        n = len(column)
        chance = lambda margin: 1 / (1 + np.exp(-4 * np.clip(margin, -20, 20)))
        own = sums[:, :len(self.families)]
        family = own.argmax(axis=1) if n else np.zeros(0, int)
        votes = np.zeros((n, len(self.languages)))
        for k, members in enumerate(self.members):
            votes[np.ix_(family == k, members)] += 1  # only the family's languages stand
        score = chance(own[np.arange(n), family]) if len(self.families) > 1 else np.ones(n)
        for k, (a, b) in enumerate(self.pairs):
            margin = sums[:, len(self.families) + k]
            for x, m in ((a, margin), (b, -margin)):
                votes[:, x] += np.where(votes[:, x] > 0, (m > 0) + 1e-3 * chance(m), 0)
        best = votes.argmax(axis=1) if n else np.zeros(0, int)
        for k, (a, b) in enumerate(self.pairs):
            margin = sums[:, len(self.families) + k]
            score = np.where(best == a, np.minimum(score, chance(margin)), score)
            score = np.where(best == b, np.minimum(score, chance(-margin)), score)
        data, offsets = text_buffer(column)
        known = np.zeros(n, bool)
        letter = (_SYMBOL > 0) & (np.arange(256) < 128)
        for i in range(n):
            part = data[offsets[i]:offsets[i + 1]]
            known[i] = letter[part[:200]].any() or letter[part].any() or any(
                c.isalpha() for c in part[part >= 128].tobytes().decode("utf-8", "ignore"))
        lang = np.where(known, np.array(self.languages, object)[best], "und") if n else np.array([], object)
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(np.where(known, score, 0.0), pa.float64())], ["lang", "score"])


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 400) -> LanguageModel:
    """Fit on a sample of labelled texts: about ``per_language`` of each language, chosen by a hash of the text.

    Repeated texts count once in the sample.  Without labelled texts the model knows no language.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return LanguageModel([], [])
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, per_language / r["count"]))])
    rows = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()
    rows = sorted((r["lang"], r["text"]) for r in rows.toLocalIterator())
    return LanguageModel([r[1] for r in rows], [r[0] for r in rows])


def language_column(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """A struct column (lang, score): ``und`` and 0 where the text is null or has no letter."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(column: pa.Array) -> pa.Array:
        return shared.value.predict(column)

    return identify(F.col(text))


def document_languages(spark: SparkSession, lake: str) -> DataFrame:
    """The predicted language of every document; a fifth of the documents is never learned from."""
    docs = spark.read.parquet(f"{lake}/documents.parquet").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)))
    model = fit_language_model(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_column(spark, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
