"""Relational building blocks: projections, filters, dedup, top-1, joins.

Most are a single DataFrame call with a rule attached (how NULLs are read,
which row of a group wins).  They are written so Catalyst can still push
filters to the scan and prune columns through them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.columns import col_, null_default


# --- projections -----------------------------------------------------------

def project_alias(df: DataFrame, *cols: str, **aliases: str) -> DataFrame:
    """Select columns, optionally under new names (``new=old``)."""
    return df.select(*[F.col(c) for c in cols], *[F.col(old).alias(new) for new, old in aliases.items()])


def project_field(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Lift struct fields (``"s.a"``) to top-level columns, adding or replacing."""
    return df.withColumns({name: F.col(path) for name, path in fields.items()})


def flatten_struct(df: DataFrame, struct_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Expand every field of a struct beside the chosen parent columns."""
    return df.select(*keep, f"{struct_col}.*")


def tag_literal(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant column, e.g. the provider a page was fetched for."""
    return df.withColumn(name, F.lit(value))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename many columns at once; unnamed columns keep their names."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    return df.drop(*cols)


# --- filters ---------------------------------------------------------------

def filter_equals(df: DataFrame, c: str, value) -> DataFrame:
    """Rows whose column equals a literal (pushed to the scan)."""
    return df.where(F.col(c) == F.lit(value))


def filter_not_null(df: DataFrame, c: str) -> DataFrame:
    """Drop NULLs; empty strings stay."""
    return df.where(F.col(c).isNotNull())


def filter_nested(df: DataFrame, equalities: Mapping[str, object]) -> DataFrame:
    """Rows whose (possibly nested) fields meet all the equalities."""
    cond = F.lit(True)
    for path, value in equalities.items():
        cond = cond & (F.col(path) == F.lit(value))
    return df.where(cond)


def filter_header_rows(df: DataFrame, c: str, header: str) -> DataFrame:
    """Drop stray header lines and NULL keys in one test."""
    return df.where(null_default(c, header) != header)


def filter_not_in_default(df: DataFrame, c: str, default: str, values: Iterable[str]) -> DataFrame:
    """Read NULL as ``default``, then exclude the listed values."""
    return df.where(~null_default(c, default).isin(*values))


def filter_null_token(df: DataFrame, c: str, token: str = "null") -> DataFrame:
    """Drop the text ``null`` and, by three-valued logic, SQL NULL."""
    return df.where(F.col(c) != token)


def filter_nonempty_array(df: DataFrame, c: str) -> DataFrame:
    return df.where(F.size(c) > 0)


# --- aggregation -----------------------------------------------------------

def count_rows(df: DataFrame, where: Column | None = None, alias: str = "n") -> DataFrame:
    """One-row count of all rows, or of those meeting a predicate."""
    if where is not None:
        df = df.where(where)
    return df.agg(F.count(F.lit(1)).alias(alias))


def profile_non_null(df: DataFrame, cols: Sequence[str], prefix: str = "n_") -> DataFrame:
    """Row count and each column's non-NULL count, in one pass.

    Empty strings and empty arrays count as present.
    """
    return df.agg(
        F.count(F.lit(1)).alias(f"{prefix}rows"),
        *[F.count(F.col(c)).alias(f"{prefix}{c}") for c in cols],
    )


def group_count(df: DataFrame, keys: Sequence[str], alias: str = "count") -> DataFrame:
    """Rows per key.  Partial counts are combined map-side before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def distinct_keys(df: DataFrame, c: str | Column, alias: str) -> DataFrame:
    """Each key once, e.g. the work list of films to fetch."""
    return df.select(col_(c).alias(alias)).distinct()


def dedup_by_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column] = ()) -> DataFrame:
    """Keep one whole row per key.

    With ``prefer``, the kept row maximises the preference columns; any
    remaining tie is broken by a hash of the whole row and then by the row
    itself, so the result does not depend on partitioning.  Runs as one
    aggregation with map-side partial aggregation, so a hot key is reduced
    before the shuffle rather than sorted in one task.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(list(keys))
    ranked = F.struct(
        *[p.alias(f"_p{i}") for i, p in enumerate(prefer)],
        F.xxhash64(*[F.col(c) for c in others]).alias("_h"),
        *[F.col(c) for c in others],
    )
    picked = df.groupBy(*keys).agg(F.max(ranked).alias("_w"))
    return picked.select(*keys, *[F.col("_w")[c].alias(c) for c in others]).select(*df.columns)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str] | None = None,
) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, as one aggregation.

    ``max_by`` over a struct of the order columns keeps only the winner in
    the aggregation buffer, combined map-side, so duplicates and retries
    collapse before the shuffle.
    """
    return latest_where(df, keys, order, None, values)


def latest_where(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    condition: Column | None,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Like ``latest_per_key`` over the rows meeting ``condition`` only.

    The condition is applied inside the aggregation (rows failing it have
    no ordering and are never picked), not as a filter below it.  When the
    condition and the values share an expensive expression, such as a
    parsed JSON body, it is then computed once, in the projection below the
    aggregate, instead of once in a pushed-down filter and again in the
    projection.  Keys with no qualifying row are dropped.
    """
    values = [c for c in (values or df.columns) if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    if condition is not None:
        ordering = F.when(condition, ordering)
    payload = F.struct(*[F.col(c) for c in values])
    picked = df.groupBy(*keys).agg(F.max_by(payload, ordering).alias("_w"))
    if condition is not None:
        picked = picked.where(F.col("_w").isNotNull())
    return picked.select(*keys, *[F.col("_w")[c].alias(c) for c in values])


# --- window ----------------------------------------------------------------

def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each group under a real ordering (top-1 per group).

    Spark plans the ``row_number() == 1`` filter with a partial
    ``WindowGroupLimit`` before the shuffle, so each map task forwards at most
    one row per group.
    """
    if not order_by:
        raise ValueError("first_per_group needs an ordering; ordering by the key itself ties every row")
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# --- limits and sets --------------------------------------------------------

def limit_rows(df: DataFrame, n: int, order_by: Sequence[Column] = ()) -> DataFrame:
    """At most ``n`` rows; ordered first when repeatability matters."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def union_positional(*dfs: DataFrame) -> DataFrame:
    """Append by position, keeping duplicates; the first input names the columns."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.union(other)
    return out


# --- joins -----------------------------------------------------------------

def join_left_key(left: DataFrame, right: DataFrame, on: str, cols: Sequence[str]) -> DataFrame:
    """Add attributes by key; no match gives NULL, several matches multiply rows."""
    return left.join(right.select(on, *cols), on=on, how="left")


def join_left_aggregate(left: DataFrame, facts: DataFrame, on: str, alias: str) -> DataFrame:
    """Add a per-key fact count; keys without facts get NULL, not 0.

    Facts are counted per key (partial counts map-side) before the join, so
    the join sees one row per key whatever the skew of the facts.
    """
    counts = facts.groupBy(on).agg(F.count(F.lit(1)).alias(alias))
    return left.join(counts, on=on, how="left")


# --- arrays ----------------------------------------------------------------

def explode_array(
    df: DataFrame,
    c: str,
    alias: str,
    keep_array: bool = False,
    pos: str | None = None,
) -> DataFrame:
    """One row per element; NULL and empty arrays emit nothing."""
    keep = [x for x in df.columns if keep_array or x != c]
    if pos:
        return df.select(*keep, F.posexplode(c).alias(pos, alias))
    return df.select(*keep, F.explode(c).alias(alias))


def array_length(c: str | Column) -> Column:
    """Number of elements; NULL for a NULL array."""
    return F.array_size(col_(c))


def to_json_docs(df: DataFrame, cols: Sequence[str], alias: str = "doc") -> DataFrame:
    """Serialise chosen columns of each row as one JSON object text.

    NULLs are written as JSON null rather than omitted.
    """
    return df.select(
        *[c for c in df.columns if c not in cols],
        F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias(alias),
    )
