"""The catalogue listing: crawled pages to stored listing rows, and checks.

Landed page responses are parsed once with a declared schema.  A response
is usable when its status is 200 and its body is a JSON object with
integer ``page``, ``total_pages`` and ``total_results`` and a ``results``
array of objects with integer ``id``.  For each (crawl, provider, page)
the latest usable response wins, so retries, restarts that landed a
response twice and re-fetches after a stop all collapse to one answer
before any row is emitted.  The winner is chosen by one aggregation with
map-side partial aggregation, so a provider holding a third of all pages
is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.columns import digits_to_long, fill_template, unicode_trim
from cinelake.operators.relational import latest_per_key, latest_where
from cinelake.schemas import CATALOG_PAGE
from cinelake.session import warehouse_dir
from cinelake.sources.lake import Lake
from cinelake.sources.sinks import publish_table

# Base of the film catalogue API.
API_BASE = "https://api.filmcatalog.invalid/3"

# Request URL of one listing page, and of the per-film endpoints.
PAGE_URL = API_BASE + "/discover/movie?watch_region={region}&with_watch_providers={provider}&page={page}"
DETAILS_URL = API_BASE + "/movie/{film}?language=en-US"
CREDITS_URL = API_BASE + "/movie/{film}/credits?language=en-US"

# The API serves at most this many pages of one listing.
MAX_PAGES = 500

PAGE_KEY = ["crawl_id", "provider_id", "page"]
PAIR_KEY = ["crawl_id", "provider_id"]
LATEST = ["requested_at", "response_id"]


# --- parsing and usability ---------------------------------------------------

def usable_page(doc: Column) -> Column:
    """True for a parsed listing page that can be loaded."""
    return (
        doc.isNotNull()
        & doc["page"].isNotNull()
        & doc["total_pages"].isNotNull()
        & doc["total_results"].isNotNull()
        & doc["results"].isNotNull()
        & F.forall(doc["results"], lambda e: e.isNotNull() & e["id"].isNotNull())
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Landed responses with their parsed body and a ``usable`` flag.

    The body is parsed with the declared page schema; it is never inferred.
    """
    doc = F.from_json(F.col("body"), CATALOG_PAGE)
    return (
        pages.withColumn("doc", doc)
        .withColumn("usable", (F.col("status") == 200) & F.coalesce(usable_page(F.col("doc")), F.lit(False)))
    )


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Every landed response with its usability and parsed envelope, parsed once.

    Non-200 responses are not parsed (their ``usable`` is false).
    """
    doc = F.when(F.col("status") == 200, F.from_json(F.col("body"), CATALOG_PAGE))
    return pages.select(
        "response_id", *PAGE_KEY, "requested_at", "watch_region", "status", doc.alias("doc")
    ).select(
        "response_id", *PAGE_KEY, "requested_at", "watch_region", "status",
        ((F.col("status") == 200) & F.coalesce(usable_page(F.col("doc")), F.lit(False))).alias("usable"),
        F.col("doc.total_pages").alias("total_pages"),
        F.col("doc.total_results").alias("total_results"),
        F.col("doc.results").alias("results"),
    )


def choose_pages(parsed: DataFrame) -> DataFrame:
    """The latest usable response per (crawl, provider, page) from ``parsed_pages``."""
    values = [*LATEST, "watch_region", "status", "total_pages", "total_results", "results"]
    return latest_where(parsed, PAGE_KEY, LATEST, F.col("usable"), values)


def chosen_pages(pages: DataFrame) -> DataFrame:
    """The latest usable response per (crawl, provider, page).

    Page 1 requested with and without a page parameter is one page, since
    the key is the table's page column.
    """
    return choose_pages(parsed_pages(pages.where(F.col("status") == 200)))


def quarantine_of(parsed: DataFrame) -> DataFrame:
    """Unusable responses once each, with the reason, from ``parsed_pages``."""
    return (
        parsed.where(~F.col("usable"))
        .select("response_id", "crawl_id", "provider_id", "page", "status", "requested_at")
        .dropDuplicates(["response_id"])
        .select(
            "response_id", "crawl_id", "provider_id", "page", "status", "requested_at",
            F.when(F.col("status") != 200, F.lit("http_error")).otherwise(F.lit("malformed")).alias("reason"),
        )
    )


def listing_rows(chosen: DataFrame) -> DataFrame:
    """One row per results element of each chosen page, with its position."""
    return chosen.select(
        "crawl_id", "watch_region", "provider_id", "page",
        F.posexplode("results").alias("position", "e"),
    ).select(
        "crawl_id", "watch_region", "provider_id", "page", "position",
        F.col("e.id").alias("film_id"),
        F.col("e.title").alias("title"),
        F.col("e.original_title").alias("original_title"),
    )


def catalog_listing(pages: DataFrame) -> DataFrame:
    """Pages flattened to (id, original_title, streaming), one row per entry.

    Every usable page is flattened, repeats included (no dedup, no choice
    between responses), in the stored listing's column layout: the API's
    localised ``title`` is stored under the name ``original_title`` and the
    provider id under ``streaming``.
    """
    parsed = parse_pages(pages).where("usable")
    return parsed.select("provider_id", F.explode("doc.results").alias("e")).select(
        F.col("e.id").alias("id"), F.col("e.title").alias("original_title"), F.col("provider_id").alias("streaming")
    )


def quarantine(pages: DataFrame) -> DataFrame:
    """Every unusable response once, with the reason it cannot be used."""
    return quarantine_of(parsed_pages(pages))


def typed_listing(listing_raw: DataFrame) -> DataFrame:
    """Typed rows of the listing CSV read without a header.

    Keeps rows whose ``_c0`` is ASCII digits only with a non-zero value and
    whose ``_c2`` is present; header lines, the placeholder row, NULL ids
    and the second halves of titles broken across lines all fail that test.
    """
    film_id = digits_to_long("_c0")
    return listing_raw.where((film_id != 0) & F.col("_c2").isNotNull()).select(
        film_id.alias("film_id"), F.col("_c1").alias("title"), F.col("_c2").alias("provider_id")
    )


def film_provider_pairs(listing_raw: DataFrame) -> DataFrame:
    """Distinct (film_id, provider_id) pairs of the stored listing."""
    return typed_listing(listing_raw).select("film_id", "provider_id").distinct()


# --- checks over chosen pages ------------------------------------------------

def reconcile(pages: DataFrame) -> DataFrame:
    """Declared total against stored listing rows per (crawl, provider)."""
    chosen = chosen_pages(pages)
    stats = chosen.groupBy(*PAIR_KEY).agg(
        F.sum(F.size("results")).alias("actual"),
        F.max(F.when(F.col("page") == 1, F.col("total_results"))).alias("expected"),
        F.max(F.when(F.col("page") == 1, F.col("total_pages"))).alias("declared_pages"),
    )
    pairs = pages.select(*PAIR_KEY).distinct()
    joined = pairs.join(stats, on=PAIR_KEY, how="left")
    diff = F.coalesce(F.col("actual"), F.lit(0)) - F.col("expected")
    return joined.select(
        *PAIR_KEY,
        F.col("expected").cast("bigint").alias("expected"),
        F.coalesce(F.col("actual"), F.lit(0)).cast("bigint").alias("actual"),
        diff.cast("bigint").alias("diff"),
        F.coalesce(diff == 0, F.lit(False)).alias("ok"),
        F.when(F.col("expected").isNotNull(), F.col("declared_pages") > MAX_PAGES).alias("truncated"),
    )


def resume_plan(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Pages each crawl still has to fetch, with URL and last status seen.

    The declared page count of the chosen first page plans pages 1..N,
    capped at ``max_pages``; pairs without a usable first page plan page 1.
    """
    chosen = chosen_pages(pages)
    latest_any = latest_per_key(pages.select(*PAGE_KEY, *LATEST, "status"), PAGE_KEY, LATEST, ["status"])
    pairs = pages.groupBy(*PAIR_KEY).agg(F.max("watch_region").alias("watch_region"))
    first = chosen.where(F.col("page") == 1).select(*PAIR_KEY, "total_pages")
    planned = first.where(F.col("total_pages") >= 1).select(
        *PAIR_KEY, F.explode(F.sequence(F.lit(1).cast("bigint"), F.least("total_pages", F.lit(max_pages).cast("bigint")))).alias("page")
    )
    no_first = pairs.select(*PAIR_KEY).join(first.select(*PAIR_KEY), on=PAIR_KEY, how="left_anti").select(
        *PAIR_KEY, F.lit(1).cast("bigint").alias("page")
    )
    missing = planned.unionByName(no_first).join(chosen.select(*PAGE_KEY), on=PAGE_KEY, how="left_anti")
    out = missing.join(pairs, on=PAIR_KEY, how="left").join(
        latest_any.withColumnRenamed("status", "last_status"), on=PAGE_KEY, how="left"
    )
    return out.select(
        "crawl_id", "watch_region", "provider_id", "page",
        fill_template(PAGE_URL, region="watch_region", provider="provider_id", page="page").alias("url"),
        "last_status",
    )


def coverage(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """How complete each crawl is, per (crawl, provider).

    ``planned_pages`` is the chosen first page's declared page count capped
    at ``max_pages`` (NULL without a usable first page); ``usable_pages``
    counts planned pages that have a usable response; ``expected_films`` is
    the declared total, capped at what the planned pages can hold
    (20 per page); ``stored_rows`` counts listing rows.  ``complete`` is
    true when every planned page landed usable.
    """
    chosen = chosen_pages(pages)
    first = chosen.where(F.col("page") == 1).select(
        *PAIR_KEY,
        F.least("total_pages", F.lit(max_pages).cast("bigint")).alias("planned_pages"),
        F.col("total_results").alias("declared_films"),
    )
    stats = chosen.join(first, on=PAIR_KEY, how="left").groupBy(*PAIR_KEY).agg(
        F.count_if(F.col("page") <= F.col("planned_pages")).alias("usable_pages"),
        F.sum(F.size("results")).alias("stored_rows"),
    )
    pairs = pages.groupBy(*PAIR_KEY).agg(F.max("watch_region").alias("watch_region"))
    out = pairs.join(first, on=PAIR_KEY, how="left").join(stats, on=PAIR_KEY, how="left")
    usable = F.coalesce(F.col("usable_pages"), F.lit(0))
    return out.select(
        *PAIR_KEY, "watch_region", "planned_pages", usable.cast("bigint").alias("usable_pages"),
        F.least("declared_films", F.col("planned_pages") * 20).alias("expected_films"),
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint").alias("stored_rows"),
        F.coalesce(usable == F.col("planned_pages"), F.lit(False)).alias("complete"),
    )


def title_drift(listing_raw: DataFrame, details: DataFrame) -> DataFrame:
    """Listed (film, title) pairs whose title matches none of the film's stored titles.

    The listing stores the catalogue's localised title; details hold the
    original title.  A listed title that equals no stored ``original_title``
    of the film, even after trimming and ignoring case, is reported with
    the number of listing rows and the film's stored titles (sorted).
    """
    listed = typed_listing(listing_raw).where(F.col("title").isNotNull()).groupBy("film_id", "title").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    stored = details.where(F.col("original_title").isNotNull()).groupBy(F.col("id").alias("film_id")).agg(
        F.array_sort(F.collect_set("original_title")).alias("stored_titles"),
        F.array_sort(F.collect_set(F.lower(unicode_trim(F.col("original_title"))))).alias("_keys"),
    )
    joined = listed.join(stored, on="film_id", how="inner")
    return joined.where(~F.array_contains("_keys", F.lower(unicode_trim(F.col("title"))))).select(
        "film_id", "title", "n_rows", "stored_titles"
    )


def stored_reconcile(listing_raw: DataFrame, pages: DataFrame, region: str = "BR") -> DataFrame:
    """Each provider's declared total against the rows of the stored listing.

    ``expected`` is total_results of the chosen first page of the newest
    crawl of ``region`` that has one; ``actual`` counts stored listing rows
    of the provider (rows, not distinct films).  Providers on only one side
    appear with a NULL or zero on the other.
    """
    first = chosen_pages(pages.where(F.col("watch_region") == region)).where(F.col("page") == 1)
    declared = latest_per_key(first, ["provider_id"], LATEST, ["total_results"])
    stored = typed_listing(listing_raw).groupBy("provider_id").agg(F.count(F.lit(1)).alias("actual"))
    joined = declared.join(stored, on="provider_id", how="full")
    actual = F.coalesce(F.col("actual"), F.lit(0)).cast("bigint")
    diff = actual - F.col("total_results")
    return joined.select(
        F.col("provider_id").alias("streaming"), F.col("total_results").alias("expected"), actual.alias("actual"),
        diff.alias("diff"), F.coalesce(diff == 0, F.lit(False)).alias("ok"),
    )


def snapshot_diff(listing_raw: DataFrame, pages: DataFrame, region: str = "BR") -> DataFrame:
    """Film-provider pairs added or removed between the stored listing and a crawl.

    Both sides are tagged and unioned, then grouped once by pair; partial
    aggregation removes repeats map-side, so only one shuffle is needed.
    """
    stored = typed_listing(listing_raw).select("film_id", "provider_id", F.lit(1).alias("s"), F.lit(0).alias("c"))
    current = listing_rows(chosen_pages(pages.where(F.col("watch_region") == region))).select(
        "film_id", "provider_id", F.lit(0).alias("s"), F.lit(1).alias("c")
    )
    both = stored.unionByName(current).groupBy("film_id", "provider_id").agg(
        F.max("s").alias("s"), F.max("c").alias("c")
    )
    return both.where(F.col("s") != F.col("c")).select(
        "film_id", "provider_id",
        F.when(F.col("c") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
    )


def request_urls_of(work_list: DataFrame) -> DataFrame:
    """Details and credits request URLs, two rows per film."""
    film = F.col("film_id").cast("string")
    return work_list.select(
        "film_id",
        F.inline(F.array(
            F.struct(F.lit("details").alias("endpoint"), fill_template(DETAILS_URL, film=film).alias("url")),
            F.struct(F.lit("credits").alias("endpoint"), fill_template(CREDITS_URL, film=film).alias("url")),
        )),
    )


# --- jobs over a lake folder -------------------------------------------------

def listing_typed(spark: SparkSession, lake: str) -> DataFrame:
    """Typed listing rows recovered from the stored CSV read."""
    return typed_listing(Lake(spark, lake).listing_raw)


def listing_work_list(spark: SparkSession, lake: str) -> DataFrame:
    """Distinct film ids to fetch details and credits for."""
    return typed_listing(Lake(spark, lake).listing_raw).select("film_id").distinct()


def request_urls(spark: SparkSession, lake: str) -> DataFrame:
    """Request URLs of both per-film endpoints for the whole work list."""
    return request_urls_of(listing_work_list(spark, lake))


def listing_crawl_load(spark: SparkSession, lake: str, warehouse: str | None = None) -> DataFrame:
    """Load crawled pages into the listing table ``lista_filmes``.

    Unusable responses are published to ``catalog_page_quarantine`` with
    their reason.  Both tables are replaced atomically, and a rerun over the
    same input publishes the same rows.
    """
    root = warehouse or warehouse_dir(spark)
    # Bodies are parsed once into a narrow projection kept on executor disks;
    # both tables are derived from it.  A lost block is recomputed from the scan.
    parsed = parsed_pages(Lake(spark, lake).catalog_pages).persist(StorageLevel.DISK_ONLY)
    publish_table(quarantine_of(parsed), "catalog_page_quarantine", root)
    path = publish_table(listing_rows(choose_pages(parsed)), "lista_filmes", root)
    parsed.unpersist()
    return spark.read.parquet(path)


def page_quarantine(spark: SparkSession, lake: str) -> DataFrame:
    """Every unusable landed page response with the reason."""
    return quarantine(Lake(spark, lake).catalog_pages)


def listing_reconcile(spark: SparkSession, lake: str) -> DataFrame:
    """Declared totals against stored rows per crawl and provider."""
    return reconcile(Lake(spark, lake).catalog_pages)


def crawl_resume_plan(spark: SparkSession, lake: str) -> DataFrame:
    """Pages still to fetch per crawl and provider, honouring the page cap."""
    return resume_plan(Lake(spark, lake).catalog_pages)


def crawl_coverage(spark: SparkSession, lake: str) -> DataFrame:
    """Completeness of every crawl and provider, to decide whether to publish it."""
    return coverage(Lake(spark, lake).catalog_pages)


def listing_title_drift(spark: SparkSession, lake: str) -> DataFrame:
    """Listed titles that match none of the film's stored original titles."""
    src = Lake(spark, lake)
    return title_drift(src.listing_raw, src.film_details)


def stored_listing_reconcile(spark: SparkSession, lake: str) -> DataFrame:
    """Declared catalogue totals (region BR) against the stored listing's rows."""
    src = Lake(spark, lake)
    return stored_reconcile(src.listing_raw, src.catalog_pages)


def listing_snapshot_diff(spark: SparkSession, lake: str) -> DataFrame:
    """Pairs added or removed in region BR since the stored listing."""
    src = Lake(spark, lake)
    return snapshot_diff(src.listing_raw, src.catalog_pages)


# --- reference SQL (DuckDB) over the landed tables ---------------------------

# Typed listing rows: digits-only, non-zero ids with a provider.
LISTING_TYPED_SQL = """
SELECT CAST(_c0 AS BIGINT) AS film_id, _c1 AS title, _c2 AS provider_id
FROM listing_raw
WHERE regexp_full_match(_c0, '[0-9]+') AND TRY_CAST(_c0 AS BIGINT) <> 0 AND _c2 IS NOT NULL
"""

LISTING_WORK_LIST_SQL = f"SELECT DISTINCT film_id FROM ({LISTING_TYPED_SQL})"

REQUEST_URLS_SQL = f"""
SELECT film_id, 'details' AS endpoint,
       'https://api.filmcatalog.invalid/3/movie/' || film_id || '?language=en-US' AS url
FROM ({LISTING_WORK_LIST_SQL})
UNION ALL
SELECT film_id, 'credits', 'https://api.filmcatalog.invalid/3/movie/' || film_id || '/credits?language=en-US'
FROM ({LISTING_WORK_LIST_SQL})
"""

# Distinct responses with the usability test and the chosen page per key.
PAGES_CTE = """
r AS (SELECT DISTINCT * FROM catalog_pages),
p AS (
  SELECT *, coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
     AND json_type(body, '$.page') IN ('UBIGINT', 'BIGINT')
     AND json_type(body, '$.total_pages') IN ('UBIGINT', 'BIGINT')
     AND json_type(body, '$.total_results') IN ('UBIGINT', 'BIGINT')
     AND json_type(body, '$.results') = 'ARRAY'
     AND coalesce(list_bool_and(list_transform(json_extract(body, '$.results[*]'),
           lambda e: json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.id') IN ('UBIGINT', 'BIGINT'), false))), true)
     ELSE false END, false) AS usable
  FROM r),
w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY crawl_id, provider_id, page
                                 ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM p WHERE usable)
  WHERE rn = 1),
rows AS (
  SELECT crawl_id, watch_region, provider_id, page, CAST(i AS INTEGER) AS position,
         CAST(json_extract(arr[i + 1], '$.id') AS BIGINT) AS film_id,
         json_extract_string(arr[i + 1], '$.title') AS title,
         json_extract_string(arr[i + 1], '$.original_title') AS original_title
  FROM (SELECT *, unnest(range(len(arr))) AS i
        FROM (SELECT *, json_extract(body, '$.results[*]') AS arr FROM w)))"""

LISTING_CRAWL_LOAD_SQL = f"WITH {PAGES_CTE} SELECT * FROM rows"

PAGE_QUARANTINE_SQL = f"""
WITH {PAGES_CTE}
SELECT response_id, crawl_id, provider_id, page, status, requested_at,
       CASE WHEN status <> 200 THEN 'http_error' ELSE 'malformed' END AS reason
FROM p WHERE NOT usable
"""

LISTING_RECONCILE_SQL = f"""
WITH {PAGES_CTE},
pairs AS (SELECT DISTINCT crawl_id, provider_id FROM catalog_pages),
first AS (SELECT crawl_id, provider_id,
                 CAST(json_extract(body, '$.total_results') AS BIGINT) AS expected,
                 CAST(json_extract(body, '$.total_pages') AS BIGINT) AS total_pages
          FROM w WHERE page = 1),
actual AS (SELECT crawl_id, provider_id, count(*) AS actual FROM rows GROUP BY ALL)
SELECT pairs.crawl_id, pairs.provider_id, expected, coalesce(actual, 0) AS actual,
       coalesce(actual, 0) - expected AS diff,
       coalesce(coalesce(actual, 0) - expected = 0, false) AS ok,
       CASE WHEN expected IS NOT NULL THEN total_pages > 500 END AS truncated
FROM pairs
LEFT JOIN first USING (crawl_id, provider_id)
LEFT JOIN actual USING (crawl_id, provider_id)
"""

CRAWL_RESUME_PLAN_SQL = f"""
WITH {PAGES_CTE},
pairs AS (SELECT crawl_id, provider_id, max(watch_region) AS watch_region FROM catalog_pages GROUP BY ALL),
first AS (SELECT crawl_id, provider_id, CAST(json_extract(body, '$.total_pages') AS BIGINT) AS total_pages
          FROM w WHERE page = 1),
planned AS (
  SELECT crawl_id, provider_id, unnest(range(1, least(total_pages, 500) + 1)) AS page FROM first
  UNION ALL
  SELECT crawl_id, provider_id, 1 FROM pairs
  WHERE (crawl_id, provider_id) NOT IN (SELECT (crawl_id, provider_id) FROM first)),
last AS (
  SELECT crawl_id, provider_id, page, status AS last_status FROM (
    SELECT *, row_number() OVER (PARTITION BY crawl_id, provider_id, page
                                 ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM catalog_pages) WHERE rn = 1)
SELECT pl.crawl_id, pairs.watch_region, pl.provider_id, CAST(pl.page AS BIGINT) AS page,
       'https://api.filmcatalog.invalid/3/discover/movie?watch_region=' || pairs.watch_region
         || '&with_watch_providers=' || pl.provider_id || '&page=' || pl.page AS url,
       last.last_status
FROM planned pl
JOIN pairs USING (crawl_id, provider_id)
LEFT JOIN last ON last.crawl_id = pl.crawl_id AND last.provider_id = pl.provider_id AND last.page = pl.page
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.crawl_id = pl.crawl_id AND w.provider_id = pl.provider_id AND w.page = pl.page)
"""

LISTING_SNAPSHOT_DIFF_SQL = f"""
WITH {PAGES_CTE},
stored AS (SELECT DISTINCT film_id, provider_id FROM ({LISTING_TYPED_SQL})),
cur AS (SELECT DISTINCT film_id, provider_id FROM rows WHERE watch_region = 'BR')
SELECT film_id, provider_id, 'added' AS change FROM (SELECT * FROM cur EXCEPT SELECT * FROM stored)
UNION ALL
SELECT film_id, provider_id, 'removed' FROM (SELECT * FROM stored EXCEPT SELECT * FROM cur)
"""

CRAWL_COVERAGE_SQL = f"""
WITH {PAGES_CTE},
pairs AS (SELECT crawl_id, provider_id, max(watch_region) AS watch_region FROM catalog_pages GROUP BY ALL),
first AS (SELECT crawl_id, provider_id,
                 least(CAST(json_extract(body, '$.total_pages') AS BIGINT), 500) AS planned_pages,
                 CAST(json_extract(body, '$.total_results') AS BIGINT) AS declared_films
          FROM w WHERE page = 1),
stats AS (SELECT w.crawl_id, w.provider_id,
                 count(*) FILTER (WHERE w.page <= f.planned_pages) AS usable_pages,
                 sum(len(json_extract(w.body, '$.results[*]'))) AS stored_rows
          FROM w LEFT JOIN first f USING (crawl_id, provider_id) GROUP BY ALL)
SELECT crawl_id, provider_id, watch_region, planned_pages, coalesce(usable_pages, 0) AS usable_pages,
       least(declared_films, planned_pages * 20) AS expected_films,
       CAST(coalesce(stored_rows, 0) AS BIGINT) AS stored_rows,
       coalesce(coalesce(usable_pages, 0) = planned_pages, false) AS complete
FROM pairs LEFT JOIN first USING (crawl_id, provider_id) LEFT JOIN stats USING (crawl_id, provider_id)
"""

LISTING_TITLE_DRIFT_SQL = f"""
WITH listed AS (SELECT film_id, title, count(*) AS n_rows FROM ({LISTING_TYPED_SQL})
                WHERE title IS NOT NULL GROUP BY ALL),
stored AS (SELECT id AS film_id, list_sort(list(DISTINCT original_title)) AS stored_titles,
                  list(DISTINCT lower(regexp_replace(original_title, '^\\s+|\\s+$', '', 'g'))) AS keys
           FROM film_details WHERE original_title IS NOT NULL GROUP BY id)
SELECT film_id, title, n_rows, stored_titles
FROM listed JOIN stored USING (film_id)
WHERE NOT list_contains(keys, lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g')))
"""

STORED_LISTING_RECONCILE_SQL = f"""
WITH {PAGES_CTE},
declared AS (
  SELECT provider_id, arg_max(CAST(json_extract(body, '$.total_results') AS BIGINT), (requested_at, response_id))
           AS expected
  FROM w WHERE page = 1 AND watch_region = 'BR' GROUP BY provider_id),
stored AS (SELECT provider_id, count(*) AS actual FROM ({LISTING_TYPED_SQL}) GROUP BY provider_id)
SELECT coalesce(d.provider_id, s.provider_id) AS streaming, expected, coalesce(actual, 0) AS actual,
       coalesce(actual, 0) - expected AS diff, coalesce(coalesce(actual, 0) - expected = 0, false) AS ok
FROM declared d FULL OUTER JOIN stored s ON d.provider_id = s.provider_id
"""
