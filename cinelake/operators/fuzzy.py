"""A join of texts that are a few edits apart.

A text that may differ in k edits is cut into k + 1 segments: at least one of
them stands unchanged in the other text, moved by no more than the edits
before it.  So an equality join on segments and places finds every pair, and
only those pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segments(chars_per_edit: int) -> Column:
    """Segments of ``text``: number, start (from 0) and length, the longer ones last."""
    return F.expr(f"""transform(sequence(0, char_length(text) div {chars_per_edit}), i -> named_struct(
        'number', i,
        'start', i * (char_length(text) div (1 + char_length(text) div {chars_per_edit}))
                 + greatest(0, i - 1 - char_length(text) div {chars_per_edit} + char_length(text) % (1 + char_length(text) div {chars_per_edit})),
        'length', char_length(text) div (1 + char_length(text) div {chars_per_edit})
                  + if(i > char_length(text) div {chars_per_edit} - char_length(text) % (1 + char_length(text) div {chars_per_edit}), 1, 0)))""")


def near_texts(wanted: DataFrame, known: DataFrame, chars_per_edit: int = 5) -> DataFrame:
    """For each wanted ``text`` the nearest known ones: rows (text, near, edits).

    An edit inserts, deletes or replaces one character.  A text may differ in one
    edit for every ``chars_per_edit`` of its characters.  Of the known texts that
    near, all with the fewest edits are returned.  Nulls match nothing.
    """
    wanted = wanted.select("text").where("text is not null").distinct()
    known = known.select(F.col("text").alias("near")).where("near is not null").distinct()
    segments = wanted.select("text", F.inline(_segments(chars_per_edit)))
    places = segments.select(
        "text", "number", "start", F.expr("substring(text, start + 1, length)").alias("segment"),
        F.explode(F.expr("sequence(greatest(0, start - number), start + number)")).alias("place"))
    # No segment is longer than chars_per_edit, whatever the text's length.
    pieces = known.select("near", F.explode(F.sequence(F.lit(0), F.lit(chars_per_edit))).alias("length")).where("length <= char_length(near)")
    pieces = pieces.select("near", "length", F.explode(F.expr("sequence(0, char_length(near) - length)")).alias("place"))
    pieces = pieces.where("length > 0 or near = ''").select("near", "place", F.expr("substring(near, place + 1, length)").alias("segment"))

    most = F.expr(f"char_length(text) div {chars_per_edit}")
    longer = F.expr("char_length(near) - char_length(text)")
    pairs = places.join(pieces, ["segment", "place"]).where(F.abs(F.col("place") - F.col("start") - longer) <= most - F.col("number"))
    pairs = pairs.withColumn("edits", F.levenshtein("text", "near")).where(F.col("edits") <= most)
    best = pairs.groupBy("text").agg(F.min("edits").alias("edits"))
    return pairs.select("text", "near", "edits").distinct().join(best, ["text", "edits"]).select("text", "near", "edits")
