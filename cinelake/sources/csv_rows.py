"""Headerless CSV files read in parallel, with line breaks inside quoted fields.

A quoted line break looks like a row's end, so a task that starts in the middle
of a file cannot tell where its first row begins.  The number of quotes before
it can: if odd, the task starts inside a field.  A first pass counts the quotes
of each part of a file, a second one puts lines together to rows.  Rows that lie
in several parts are joined from their pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.session import ship_package
from cinelake.sources.readers import scan_csv_positional

#: A row's text; of a piece also its file, part and place there: 0 continues a row, 1 begins one.
_ROWS = pa.schema([("file", pa.string()), ("part", pa.int64()), ("place", pa.int32()), ("text", pa.string())])


def _join_lines(inside: frozenset[tuple[str, int]]):
    """Put the lines of each part together to rows; ``inside`` names the parts that start within a field."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held, is_open, begun = None, [], False, True

        def piece(place: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"file": [here[0]], "part": [here[1]], "place": [place], "text": ["\n".join(held)]}, _ROWS)

        for batch in batches:
            files, parts = batch["file"].dictionary_encode(), batch["part"].to_numpy()
            names, number = files.dictionary.to_pylist(), files.indices.to_numpy()
            cuts = [0, *(np.flatnonzero((np.diff(parts) != 0) | (np.diff(number) != 0)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a == b:
                    continue
                if here != (now := (names[number[a]], int(parts[a]))):
                    if held:
                        yield piece(int(begun))
                    here, held = now, []
                    is_open = now in inside
                    begun = not is_open
                lines = batch["line"].slice(a, b - a)
                quotes = pc.count_substring(lines, '"').to_numpy()
                before = np.concatenate([[0], np.cumsum(quotes)]) + is_open
                starts = np.flatnonzero(before[:-1] % 2 == 0)
                is_open = bool(before[-1] % 2)
                held += lines.slice(0, starts[0] if len(starts) else len(lines)).to_pylist()
                if not len(starts):
                    continue
                if held:  # the lines so far end here: a whole row, or the end of one that began in another part
                    yield piece(0) if not begun else pa.RecordBatch.from_pydict(
                        {"file": [None], "part": [None], "place": [None], "text": ["\n".join(held)]}, _ROWS)
                whole = pa.ListArray.from_arrays(pa.array(starts - starts[0], pa.int32()), lines.slice(starts[0], starts[-1] - starts[0]))
                text = pc.binary_join(whole, "\n")
                yield pa.RecordBatch.from_arrays([*(pa.nulls(len(text), x.type) for x in list(_ROWS)[:3]), text], schema=_ROWS)
                held, begun = lines.slice(starts[-1]).to_pylist(), True
        if held:
            yield piece(int(begun))

    return rows


def scan_quoted_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read what ``scan_csv_positional`` with ``multiLine`` reads, with many tasks for a large file.

    Rows end with a line feed.  Quotes occur only around fields and, doubled,
    inside quoted ones.
    """
    options = {**options, "multiLine": "true", "lineSep": "\n", "escape": '"', "quote": '"'}
    schema = scan_csv_positional(spark, path, **options).schema  # from the first row
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), F.col("value").alias("line"))

    quotes = F.sum(F.char_length("line") - F.char_length(F.replace("line", F.lit('"'), F.lit(""))))
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "part").agg(quotes.alias("quotes")).withColumn("before", F.sum("quotes").over(before))
    # One row for each part of a file that starts inside a field, a part being what one task reads.
    inside = frozenset((r["file"], r["part"]) for r in parts.where("before % 2 = 1").select("file", "part").collect())

    ship_package(spark)
    rows = lines.mapInArrow(_join_lines(inside), "file string, part long, place int, text string")
    order = Window.partitionBy("file").orderBy("part", "place")
    pieces = rows.where("file is not null").withColumn("row", F.sum("place").over(order))
    joined = pieces.groupBy("file", "row").agg(F.sort_array(F.collect_list(F.struct("part", "place", "text"))).alias("p"))
    text = rows.where("file is null").select("text").unionByName(joined.select(F.array_join("p.text", "\n").alias("text")))
    return text.where("text != ''").select(F.from_csv("text", schema.simpleString()[7:-1].replace(":", " "), options).alias("r")).select("r.*")
