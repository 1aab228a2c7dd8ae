"""Tables stored in key buckets, so that a change rewrites only the buckets it touches.

Each bucket is a folder of its own, and the table is a catalog view over the
current folder of every bucket.  New folders are complete before the view is
replaced, in one step, so readers see all buckets of the old state or all of the
new one.  A list of the buckets and their folders lies beside them.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.session import run_id
from cinelake.sources.catalog import drop_table, table_exists
from cinelake.sources.sinks import list_subfolders, new_version_path

_BUCKET = "_bucket"


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _state(spark: SparkSession, name: str) -> dict[str, str]:
    """Key column, number of buckets and list of folders of a table."""
    rows = spark.sql(f"SHOW TBLPROPERTIES `{name}`").collect()
    return {r["key"].removeprefix("buckets."): r["value"] for r in rows if r["key"].startswith("buckets.")}


def _folders(spark: SparkSession, name: str) -> dict[int, str]:
    return {r["bucket"]: r["folder"] for r in spark.read.json(_state(spark, name)["list"], "bucket int, folder string").collect()}


def gather(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """``df`` with the rows of each bucket brought together, so that few files are written."""
    return df.withColumn(_BUCKET, bucket_of(key, buckets)).hint("rebalance", _BUCKET).drop(_BUCKET)


def gather_for(df: DataFrame, name: str, key: str | None = None) -> DataFrame:
    """``df`` with its rows brought together by the buckets of table ``name``."""
    state = _state(df.sparkSession, name)
    return gather(df, key or state["key"], int(state["number"]))


def _publish(df: DataFrame, name: str, root: str, key: str, buckets: int, kept: dict[int, str]) -> None:
    spark, path = df.sparkSession, new_version_path(root, name)
    df.withColumn(_BUCKET, bucket_of(key, buckets)).write.partitionBy(_BUCKET).parquet(path)
    written = {int(f.split("=")[1]): posixpath.join(path, f) for f in list_subfolders(spark, path) if f.startswith(f"{_BUCKET}=")}
    folders = sorted((kept | written).items())
    if not folders:  # a table without rows still has a schema
        df.limit(0).coalesce(1).write.parquet(empty := posixpath.join(path, "empty"))
        folders = [(-1, empty)]
    listed = posixpath.join(root, name, f"buckets-{run_id()}")
    spark.createDataFrame(folders, "bucket int, folder string").coalesce(1).write.json(listed)

    if table_exists(spark, name) and not _state(spark, name):
        drop_table(spark, name)  # a plain table of this name; its files stay
    properties = {"key": key, "number": buckets, "list": listed}
    columns = ", ".join(f"`{c}`" for c in df.columns)
    base = posixpath.join(root, name)
    paths = ",".join(posixpath.relpath(folder, base) for _, folder in folders)
    spark.sql(
        f"CREATE OR REPLACE VIEW `{name}` TBLPROPERTIES ({', '.join(f'''"buckets.{k}" = "{v}"''' for k, v in properties.items())}) "
        f"AS SELECT {columns} FROM parquet.`{base}/{{{paths}}}`")


def publish_buckets(df: DataFrame, name: str, root: str, key: str, buckets: int = 256) -> DataFrame:
    """Replace table ``name`` by ``df``, dealt into so many buckets by ``key``; returns the stored rows."""
    _publish(gather(df, key, buckets), name, root, key, buckets, {})
    return df.sparkSession.table(name)


def read_buckets(spark: SparkSession, name: str, numbers: Iterable[int]) -> DataFrame:
    """The rows of some buckets; the files of others are not read."""
    folders = _folders(spark, name)
    paths = [folders[i] for i in sorted(set(numbers)) if i in folders]
    return spark.read.schema(spark.table(name).schema).parquet(*paths) if paths else spark.table(name).limit(0)


def touched_buckets(keys: DataFrame, name: str) -> list[int]:
    """Which buckets of table ``name`` the keys (one column, of any name) fall into."""
    number = int(_state(keys.sparkSession, name)["number"])
    return sorted(r[0] for r in keys.select(bucket_of(keys.columns[0], number)).distinct().collect())


def replace_buckets(df: DataFrame, name: str, root: str, numbers: Iterable[int], gathered: bool = False) -> None:
    """Replace all rows of some buckets by those of ``df``, which belong there; other buckets stay as they are.

    Rows read from the buckets lie together already.  With ``gathered`` all rows
    do, and are written without being moved.
    """
    state = _state(df.sparkSession, name)
    gone = set(numbers)
    kept = {i: folder for i, folder in _folders(df.sparkSession, name).items() if i not in gone and i >= 0}
    _publish(df if gathered else gather_for(df, name), name, root, state["key"], int(state["number"]), kept)
