"""Structured Streaming jobs over landed responses.

Landed responses arrive as Parquet files in a source folder.  Each job
reads them with ``readStream`` and a declared schema, keeps its progress in
a checkpoint folder, and writes each micro-batch into a folder named by
the batch id (one sub-folder per attempt).  A batch replayed after a stop
finds a committed attempt (``_SUCCESS``) and skips the write, so a restart
never applies a batch twice and nothing is deleted.  Readers merge the
first committed attempt of every batch.

* ``listing_ingest``: catalogue pages -> listing rows.  Each batch keeps
  the newest usable response per page; the current listing takes, per
  page, the rows of the newest version over all batches, so a newer
  response replaces a page's rows whatever order files arrive in.
* ``fetch_status_hourly``: response counts per endpoint, fetch hour and
  status.  Responses are deduplicated by id in the state store and
  counted in one-hour event-time windows with no watermark: a response
  landing days late still counts in its fetch hour.
* ``details_stream_upsert``: refreshed details applied to the stored
  details.  Each batch logs its newest response per film; the current
  details take the newest by (fetched_at, response_id) over all batches,
  so a late response with an older fetch time never overrides.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.operators.relational import latest_per_key, latest_where
from cinelake.plans.listing import PAGE_KEY, choose_pages, listing_rows, parsed_pages, quarantine_of
from cinelake.plans.refresh import upsert_details, usable_flag
from cinelake.schemas import DETAILS, DETAILS_COLUMNS
from cinelake.session import run_id, warehouse_dir
from cinelake.sources.sinks import list_subfolders, path_exists, publish_table

PAGES_SOURCE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("watch_region", T.StringType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("page", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

RESPONSES_SOURCE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("film_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def read_landed(spark: SparkSession, source_dir: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed Parquet files, in arrival order, with a declared schema.

    Files are found at any depth below ``source_dir``, since landing jobs
    commonly write one folder per delivery.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def batch_folder(root: str, batch_id: int) -> str:
    return posixpath.join(root, f"batch={batch_id:012d}")


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first committed attempt folder of one batch, if any."""
    for name in list_subfolders(spark, folder):
        path = posixpath.join(folder, name)
        if name.startswith("attempt-") and path_exists(spark, posixpath.join(path, "_SUCCESS")):
            return path
    return None


def write_batch_once(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows unless that batch was already committed.

    Each attempt writes its own folder, so a replay after a stop never
    touches files an earlier attempt left behind; readers use the first
    committed attempt of every batch.
    """
    folder = batch_folder(root, batch_id)
    if committed_attempt(df.sparkSession, folder) is not None:
        return
    df.write.mode("errorifexists").parquet(posixpath.join(folder, f"attempt-{run_id()}"))


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """One committed attempt folder per batch, in batch order."""
    paths = []
    for name in list_subfolders(spark, root):
        if name.startswith("batch="):
            attempt = committed_attempt(spark, posixpath.join(root, name))
            if attempt is not None:
                paths.append(attempt)
    return paths


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed batches under ``root`` (empty when none yet)."""
    paths = committed_batches(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _run(query, timeout_seconds: float | None) -> None:
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
    if query.exception():
        raise query.exception()


# --- listing ingest ----------------------------------------------------------

LISTING_LOG = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("watch_region", T.StringType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("page", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("film_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("response_id", T.LongType()),
])

PAGE_VERSIONS = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("page", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("response_id", T.LongType()),
])

QUARANTINE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("page", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])


def _listing_batch(out_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_pages(batch).persist()
        write_batch_once(quarantine_of(parsed), posixpath.join(out_dir, "quarantine"), batch_id)
        chosen = choose_pages(parsed)
        versions = chosen.select(*PAGE_KEY, "requested_at", "response_id")
        rows = listing_rows(chosen).join(versions, on=PAGE_KEY)
        write_batch_once(rows.select(*LISTING_LOG.fieldNames()), posixpath.join(out_dir, "log"), batch_id)
        # Last, as readers take a batch into account once its versions are there.
        write_batch_once(versions, posixpath.join(out_dir, "versions"), batch_id)
        parsed.unpersist()
    return apply


def start_listing_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None):
    """Start consuming landed page responses; processes what is available, then stops."""
    stream = read_landed(spark, source_dir, PAGES_SOURCE, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(_listing_batch(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _batch_id(path: str) -> int:
    return int(path.rstrip("/").split("/")[-2].split("=", 1)[1])


def latest_compaction(spark: SparkSession, out_dir: str) -> tuple[str | None, int]:
    """The newest committed compacted snapshot and the last batch it covers."""
    root = posixpath.join(out_dir, "compacted")
    best, upto = None, -1
    for name in list_subfolders(spark, root):
        path = posixpath.join(root, name)
        if name.startswith("upto=") and path_exists(spark, posixpath.join(path, "rows", "_SUCCESS")):
            covered = int(name.split("=", 1)[1].split("-", 1)[0])
            if covered > upto:
                best, upto = path, covered
    return best, upto


def current_listing(spark: SparkSession, out_dir: str, compact: bool = True) -> DataFrame:
    """The listing as of the committed batches: newest version of every page.

    Reads the newest compacted snapshot plus only the batches after it, so
    the work per run follows what landed since the last run, not the whole
    history.  With ``compact`` the merged state is written as a new snapshot
    for the next run.
    """
    base, upto = latest_compaction(spark, out_dir)
    version_paths = [p for p in committed_batches(spark, posixpath.join(out_dir, "versions")) if _batch_id(p) > upto]
    complete = {_batch_id(p) for p in version_paths}
    log_paths = [p for p in committed_batches(spark, posixpath.join(out_dir, "log")) if _batch_id(p) in complete]

    def read(paths: list[str], schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    versions = read(version_paths, PAGE_VERSIONS)
    log = read(log_paths, LISTING_LOG)
    if base is not None:
        versions = versions.unionByName(spark.read.schema(PAGE_VERSIONS).parquet(posixpath.join(base, "versions")))
        log = log.unionByName(spark.read.schema(LISTING_LOG).parquet(posixpath.join(base, "rows")))
    newest = latest_per_key(versions, PAGE_KEY, ["requested_at", "response_id"])
    rows = log.join(newest, on=[*PAGE_KEY, "requested_at", "response_id"], how="left_semi").dropDuplicates(
        [*PAGE_KEY, "position"]
    )
    last = max([_batch_id(p) for p in version_paths] + [upto])
    if compact and version_paths:
        target = posixpath.join(out_dir, "compacted", f"upto={last:012d}-{run_id()}")
        newest.write.mode("errorifexists").parquet(posixpath.join(target, "versions"))
        rows.write.mode("errorifexists").parquet(posixpath.join(target, "rows"))
        rows = spark.read.schema(LISTING_LOG).parquet(posixpath.join(target, "rows"))
    return rows.select(
        "crawl_id", "watch_region", "provider_id", "page", "position", "film_id", "title", "original_title"
    )


def quarantined_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, posixpath.join(out_dir, "quarantine"), QUARANTINE).dropDuplicates(["response_id"])


def listing_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                   timeout_seconds: float | None = None, table: str | None = "lista_filmes_stream",
                   warehouse: str | None = None) -> DataFrame:
    """Run the ingest over everything landed so far; publish and return the listing.

    The merged listing is published as a new version of ``table`` (skipped
    when ``table`` is None), so readers get a compacted copy rather than
    merging the batch log themselves.
    """
    _run(start_listing_ingest(spark, source_dir, out_dir, checkpoint_dir), timeout_seconds)
    current = current_listing(spark, out_dir)
    if table is None:
        return current
    path = publish_table(current, table, warehouse or warehouse_dir(spark))
    return spark.read.parquet(path)


# --- fetch status per hour ---------------------------------------------------

HOURLY = T.StructType([
    T.StructField("endpoint", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("n", T.LongType()),
])


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Distinct responses per endpoint, fetch hour and status, late rows included."""
    w = F.window("fetched_at", "1 hour")
    return (
        stream.dropDuplicates(["response_id"])
        .groupBy("endpoint", w.alias("w"), "status")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("endpoint", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "status", "n")
    )


def _snapshot_batch(out_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, out_dir, batch_id)
    return apply


def start_fetch_status_hourly(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None):
    stream = read_landed(spark, source_dir, RESPONSES_SOURCE, max_files_per_trigger)
    return (
        hourly_counts(stream).writeStream.outputMode("complete")
        .foreachBatch(_snapshot_batch(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def latest_snapshot(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """The newest committed complete-mode snapshot."""
    paths = committed_batches(spark, out_dir)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(paths[-1])


def fetch_status_hourly(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        timeout_seconds: float | None = None) -> DataFrame:
    """Run the hourly counter over everything landed so far and return the counts."""
    _run(start_fetch_status_hourly(spark, source_dir, out_dir, checkpoint_dir), timeout_seconds)
    return latest_snapshot(spark, out_dir, HOURLY)


# --- streamed details upsert -------------------------------------------------

UPSERT_LOG = T.StructType([
    T.StructField("film_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("response_id", T.LongType()),
    *DETAILS.fields,
])

FETCH_QUARANTINE = T.StructType([
    T.StructField("film_id", T.LongType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("url", T.StringType()),
])


def _upsert_batch(out_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        details = batch.where(F.col("endpoint") == "details").withColumn("usable", usable_flag()).persist()
        newest = latest_where(details, ["film_id"], ["fetched_at", "response_id"], F.col("usable"),
                              ["fetched_at", "response_id", "body"])
        winners = newest.select("film_id", "fetched_at", "response_id", F.from_json("body", DETAILS).alias("doc"))
        bad = details.where(~F.coalesce("usable", F.lit(False))).dropDuplicates(["response_id"])
        write_batch_once(bad.select(*FETCH_QUARANTINE.fieldNames()), posixpath.join(out_dir, "quarantine"), batch_id)
        write_batch_once(winners.select("film_id", "fetched_at", "response_id", "doc.*"),
                         posixpath.join(out_dir, "log"), batch_id)
        details.unpersist()
    return apply


def start_details_stream_upsert(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                                max_files_per_trigger: int | None = None):
    """Start logging each batch's newest usable response per film; processes what is available, then stops."""
    stream = read_landed(spark, source_dir, RESPONSES_SOURCE, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(_upsert_batch(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_details(spark: SparkSession, stored: DataFrame, out_dir: str, compact: bool = True) -> DataFrame:
    """Stored details with every streamed film replaced by its newest document.

    The newest document per film is kept as a compacted snapshot; each run
    merges that snapshot with the batches after it only.
    """
    root = posixpath.join(out_dir, "compacted")
    base, upto = None, -1
    for name in list_subfolders(spark, root):
        path = posixpath.join(root, name)
        covered = int(name.split("=", 1)[1].split("-", 1)[0]) if name.startswith("upto=") else -1
        if covered > upto and path_exists(spark, posixpath.join(path, "_SUCCESS")):
            base, upto = path, covered
    paths = [p for p in committed_batches(spark, posixpath.join(out_dir, "log")) if _batch_id(p) > upto]
    log = spark.read.schema(UPSERT_LOG).parquet(*paths) if paths else spark.createDataFrame([], UPSERT_LOG)
    if base is not None:
        log = log.unionByName(spark.read.schema(UPSERT_LOG).parquet(base))
    newest = latest_per_key(log, ["film_id"], ["fetched_at", "response_id"]).select(*UPSERT_LOG.fieldNames())
    if compact and paths:
        target = posixpath.join(root, f"upto={max(_batch_id(p) for p in paths):012d}-{run_id()}")
        newest.write.mode("errorifexists").parquet(target)
        newest = spark.read.schema(UPSERT_LOG).parquet(target)
    return upsert_details(stored, newest).select(*DETAILS_COLUMNS)


def details_stream_upsert(spark: SparkSession, stored: DataFrame, source_dir: str, out_dir: str,
                          checkpoint_dir: str, timeout_seconds: float | None = None,
                          table: str | None = "d_filmes_stream", warehouse: str | None = None) -> DataFrame:
    """Apply everything landed so far to ``stored``; publish and return the merged details."""
    _run(start_details_stream_upsert(spark, source_dir, out_dir, checkpoint_dir), timeout_seconds)
    merged = current_details(spark, stored, out_dir)
    if table is None:
        return merged
    path = publish_table(merged, table, warehouse or warehouse_dir(spark))
    return spark.read.parquet(path)
