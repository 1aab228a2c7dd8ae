"""Writers: landing text, CSV, JSON Lines, per-key folders and tables.

Curated tables are published atomically: each run writes a complete new
version folder, and only then is the catalog name pointed at it.  A failed
run leaves the previous version readable and registered.
"""

from __future__ import annotations

import posixpath

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.session import run_id
from cinelake.sources.catalog import repoint_table, table_exists

# CSV options that keep NULL apart from the empty string and survive commas,
# quotes and line breaks inside values.
CSV_FIDELITY = {
    "nullValue": "\x01NULL\x01",  # control characters, so that no text reads as NULL
    "emptyValue": '""',
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_FIDELITY = {**CSV_FIDELITY, "emptyValue": "", "multiLine": "true"}


class SchemaMismatch(ValueError):
    """New rows do not have the table's column names, order and types."""


def sink_raw(df: DataFrame, c: str, path: str, mode: str = "errorifexists") -> None:
    """Land one text column unparsed, one value per line; ``read_raw`` reads it back whole.

    Inside a value a line feed is written as ``\\n`` and a backslash as two.
    ``mode="overwrite"`` replaces the folder; by default an existing folder
    is refused.
    """
    value = F.col(c).cast("string")
    for text, written in (("\\", "\\\\"), ("\n", "\\n")):
        value = F.replace(value, F.lit(text), F.lit(written))
    df.select(value.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def read_raw(spark: SparkSession, path: str, alias: str = "value") -> DataFrame:
    """The values that ``sink_raw`` wrote, character for character."""
    value = F.col("value")
    # Written lines hold no line feed, so it can stand for a backslash until the two are swapped.
    for written, text in (("\\\\", "\n"), ("\\n", "\\")):
        value = F.replace(value, F.lit(written), F.lit(text))
    value = F.when(F.contains("value", F.lit("\\")), F.translate(value, "\n\\", "\\\n")).otherwise(F.col("value"))
    return spark.read.text(path, lineSep="\n").select(value.alias(alias))


def sink_csv(df: DataFrame, path: str, mode: str = "errorifexists", **options: str) -> None:
    """Write CSV with a header line per file; ``mode="overwrite"`` replaces the folder."""
    df.write.mode(mode).options(**{**CSV_FIDELITY, **options}).csv(path, header=True)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Read CSV written by ``sink_csv`` back with its header and declared types."""
    return spark.read.options(**{**CSV_READ_FIDELITY, **options}).schema(schema).csv(path, header=True)


def sink_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON Lines; by default fail, leaving files untouched, if the path exists."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def sink_json_per_key(df: DataFrame, key: str, path: str, mode: str = "errorifexists") -> None:
    """Write JSON Lines with one sub-folder per key value.

    ``partitionBy`` moves the partition column out of the files, so the
    folder is keyed on a copy and the key itself stays inside every record.
    Rows are clustered by key, and adaptive execution splits a large key by
    size, so the number of writing tasks follows the data.
    """
    part_col = f"_{key}_part"
    (df.withColumn(part_col, F.col(key)).hint("rebalance", part_col)
       .write.mode(mode).option("ignoreNullFields", "false")
       .partitionBy(part_col).json(path))


def new_version_path(root: str, name: str) -> str:
    """A fresh, sortable version folder for a table."""
    return posixpath.join(root, name, "v-" + run_id())


def same_schema(a: T.StructType, b: T.StructType) -> bool:
    """Equal column names, order and types, ignoring nullability."""
    def strip(dt: T.DataType):
        if isinstance(dt, T.StructType):
            return tuple((f.name, strip(f.dataType)) for f in dt.fields)
        if isinstance(dt, T.ArrayType):
            return ("array", strip(dt.elementType))
        if isinstance(dt, T.MapType):
            return ("map", strip(dt.keyType), strip(dt.valueType))
        return dt.simpleString()
    return strip(a) == strip(b)


def publish_table(df: DataFrame, name: str, root: str, fmt: str = "parquet",
                  check_schema: bool = False, num_files: int | None = None,
                  verify: Callable[[DataFrame], None] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and repoint the name.

    With ``check_schema`` the write is refused (``SchemaMismatch``) unless
    the rows have the registered table's schema; the old rows stay in place.
    Without it, rows and schema are both replaced.  ``verify`` gets the written
    rows and may raise; the table then keeps its old rows.  Returns the new
    location.
    """
    spark = df.sparkSession
    if check_schema and table_exists(spark, name):
        current = spark.table(name).schema
        if not same_schema(current, df.schema):
            raise SchemaMismatch(
                f"rows for {name} have schema {df.schema.simpleString()}, "
                f"table has {current.simpleString()}"
            )
    path = new_version_path(root, name)
    out = df.coalesce(num_files) if num_files else df
    writer = out.write.format(fmt).mode("errorifexists")
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    writer.save(path)
    if verify is not None:
        verify(spark.read.format(fmt).load(path))
    repoint_table(spark, name, path, fmt)
    return path


def sink_table_overwrite(df: DataFrame, name: str, root: str, fmt: str = "parquet") -> str:
    """Replace a table's rows only when the new rows have its schema."""
    return publish_table(df, name, root, fmt, check_schema=True)


def sink_table_replace_schema(df: DataFrame, name: str, root: str, fmt: str = "parquet") -> str:
    """Replace both the rows and the schema of a table."""
    return publish_table(df, name, root, fmt, check_schema=False)


def compact_table(spark: SparkSession, src: str, dst: str, num_files: int, fmt: str = "parquet") -> None:
    """Rewrite the rows at ``src`` into at most ``num_files`` files at ``dst``.

    ``repartition`` (not ``coalesce``) keeps the rewrite parallel: the read
    side is split across all tasks and only the final files are few.
    """
    spark.read.format(fmt).load(src).repartition(num_files).write.format(fmt).mode("errorifexists").save(dst)


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Path and size in bytes of each data file under a folder (names not starting with _ or .)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    files = []
    while found.hasNext():
        file = found.next()
        if not file.getPath().getName().startswith(("_", ".")):
            files.append((file.getPath().toString(), file.getLen()))
    return files


def count_data_files(spark: SparkSession, path: str) -> int:
    """Number of data files under a folder."""
    return len(data_files(spark, path))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the immediate sub-folders of ``path`` (metadata only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())
