"""Which columns identify a row: all minimal keys of a table.

Two rows that agree in some columns show that a key needs one of the others.
From the pairs known so far follow the smallest sets of columns that tell each
pair apart.  Spark looks for rows that such a set does not tell apart, over the
whole table and for all sets in one pass.  Each pair found narrows the sets down,
until none is left to find.  Rows that differ from all others in columns which
every open set has are told apart for good, so they are left out from then on.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.session import cut_lineage


def _value_hash(field: T.StructField) -> Column:
    """Equal for equal values only: NULL differs from the empty text, and all NaN and both zeros are alike."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        value = F.when(F.isnan(value), F.lit(float("nan"))).otherwise(value + F.lit(0.0))
    if isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
        value = F.to_json(F.struct(value), {"ignoreNullFields": "false"})
    return F.xxhash64(F.isnull(value), value)


def smallest_covers(sets: Iterable[frozenset[int]]) -> set[frozenset[int]]:
    """All minimal sets that share an element with each of ``sets``."""
    covers = {frozenset()}
    for one in sets:
        kept = {c for c in covers if c & one}
        grown = {c | {x} for c in covers - kept for x in one}
        covers = kept | {g for g in grown if not any(c < g or c == g for c in kept) and not any(o < g for o in grown)}
    return covers


def _rivals(rows: DataFrame, names: list[str]) -> DataFrame:
    """Rows that agree in some columns with a row that is not the same."""
    rows = rows.withColumn("group", F.xxhash64(F.lit(0), *names))
    shared = rows.groupBy("group").agg(F.min("row").alias("a"), F.max("row").alias("b")).where("a < b")
    return rows.join(shared, "group", "left_semi").drop("group")


def _clashes(rows: DataFrame, names: list[str], sets: list[frozenset[int]]) -> list[Row]:
    """For each set of columns (by its place) two different rows (a, b) that agree in them, if there are any."""
    groups = F.array(*(F.xxhash64(F.lit(0), *(names[i] for i in sorted(s))) for s in sets))
    found = rows.select("row", F.posexplode(groups).alias("set", "group")).groupBy("set", "group").agg(
        F.min("row").alias("a"), F.max("row").alias("b")).where("a < b")
    return found.groupBy("set").agg(F.min_by(F.struct("a", "b"), "group").alias("pair")).select("set", "pair.*").collect()


def minimal_keys(df: DataFrame) -> list[list[str]]:
    """The minimal sets of columns in which no two different rows of ``df`` agree.

    Repeated rows count as one, so there is at least one key: no column at all if
    fewer than two rows differ.
    """
    names = [f"c{i}" for i in range(len(df.columns))]
    rows = df.select(*(_value_hash(f).alias(n) for f, n in zip(df.schema.fields, names, strict=True)))
    rows = cut_lineage(rows.withColumn("row", F.xxhash64(*names)))
    differences: set[frozenset[int]] = set()
    proven: set[frozenset[int]] = set()
    told: frozenset[int] = frozenset()
    while open_sets := sorted(smallest_covers(differences) - proven, key=sorted):
        # Sets found later hold one of these, so they have the shared columns, too.
        shared = frozenset.intersection(*open_sets)
        if len(open_sets) > 1 and shared > told:
            rows, told = cut_lineage(_rivals(rows, [names[i] for i in sorted(shared)])), shared
        # Most sets that are no key fail on a few rows already; only the whole table proves one.
        found = _clashes(rows.where("pmod(row, 16) = 0"), names, open_sets)
        if not found:
            found = _clashes(rows, names, open_sets)
            proven |= set(open_sets) - {open_sets[r["set"]] for r in found}
        wanted = [x for r in found for x in (r["a"], r["b"])]
        values = {r["row"]: r for r in rows.where(F.col("row").isin(wanted)).dropDuplicates(["row"]).collect()} if wanted else {}
        for pair in found:
            a, b = values[pair["a"]], values[pair["b"]]
            differences.add(frozenset(i for i, n in enumerate(names) if a[n] != b[n]))
    return [[df.columns[i] for i in sorted(key)] for key in sorted(smallest_covers(differences), key=sorted)]
