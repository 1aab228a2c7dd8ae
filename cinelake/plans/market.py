"""Prices over time, which providers to subscribe to, and award links by title and year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.columns import AWARDS_HEADER_FIRST, NULL_TOKEN, is_award_win, unicode_trim
from cinelake.operators.fuzzy import near_texts
from cinelake.plans.listing import chosen_pages, listing_rows, typed_listing
from cinelake.session import cut_lineage, warehouse_dir
from cinelake.sources.lake import Lake
from cinelake.sources.sinks import publish_table

PRICE_KEY = ["id_streaming", "watch_region"]


def price_periods(observations: DataFrame) -> DataFrame:
    """Periods of one price per provider and region: [valid_from, valid_to), the last open.

    Observations without a price are ignored; of several at one time the one
    with the largest observation_id counts.  Unchanged prices are first dropped
    day by day, so that a provider read very often reaches the last window as
    little more than its price changes.
    """
    price = F.col("valor_streaming")
    known = observations.where(price.isNotNull() & ~F.isnan(price)).groupBy(*PRICE_KEY, "observed_at").agg(
        F.max_by("valor_streaming", "observation_id").alias("valor_streaming"))
    for keys in ([*PRICE_KEY, F.to_date("observed_at")], PRICE_KEY):
        before = F.lag("valor_streaming").over(Window.partitionBy(*keys).orderBy("observed_at"))
        known = known.withColumn("_before", before).where(~price.eqNullSafe(F.col("_before"))).drop("_before")
    until = F.lead("observed_at").over(Window.partitionBy(*PRICE_KEY).orderBy("observed_at"))
    return known.select(*PRICE_KEY, F.col("observed_at").alias("valid_from"), until.alias("valid_to"), "valor_streaming")


def provider_price_history(spark: SparkSession, lake: str, warehouse: str | None = None) -> DataFrame:
    """Publish the price periods of every provider and region; returns the published rows."""
    periods = price_periods(Lake(spark, lake).table("provider_prices"))
    return spark.read.parquet(publish_table(periods, "provider_price_history", warehouse or warehouse_dir(spark)))


def crawl_price_per_film(spark: SparkSession, lake: str) -> DataFrame:
    """Price per listed film of each crawl and provider, at the price valid when the crawl began."""
    src = Lake(spark, lake)
    keys = ["crawl_id", "watch_region", "provider_id"]
    crawls = src.catalog_pages.groupBy(*keys).agg(F.min("requested_at").alias("crawled_at"))
    films = listing_rows(chosen_pages(src.catalog_pages)).groupBy(*keys).agg(F.count_distinct("film_id").alias("n_films"))
    periods = price_periods(src.table("provider_prices")).withColumnRenamed("id_streaming", "provider_id").alias("p")
    valid = (
        (F.col("c.provider_id") == F.col("p.provider_id")) & (F.col("c.watch_region") == F.col("p.watch_region"))
        & (F.col("crawled_at") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("crawled_at") < F.col("valid_to")))
    )
    priced = crawls.join(films, on=keys, how="left").alias("c").join(periods, on=valid, how="left")
    n = F.coalesce("n_films", F.lit(0))
    return priced.select(
        *[f"c.{k}" for k in keys], "crawled_at", n.cast("bigint").alias("n_films"), "valor_streaming",
        F.when(n > 0, F.col("valor_streaming") / n).alias("price_per_film"),
    )


def subscription_order(spark: SparkSession, lake: str) -> DataFrame:
    """Providers in the order that adds the most films not yet covered, with the running cost.

    Films are counted per set of providers carrying them, so each round reads
    those counts only.  Rounds are bounded by the provider table, whose size
    is fixed.  Ties go to the lower price, then to the smaller id.
    """
    src = Lake(spark, lake)
    left = {r["id_streaming"]: r["valor_streaming"] for r in src.providers.select("id_streaming", "valor_streaming").collect()}
    carried = typed_listing(src.listing_raw).join(
        src.providers.select(F.col("id_streaming").alias("provider_id")), on="provider_id", how="left_semi")
    sets = carried.groupBy("film_id").agg(F.array_sort(F.collect_set("provider_id")).alias("ps"))
    open_sets = cut_lineage(sets.groupBy("ps").agg(F.count(F.lit(1)).alias("w")))
    rows, films, price = [], 0, 0.0
    while left:
        adds = {r["p"]: r["n"] for r in open_sets.select(F.explode("ps").alias("p"), "w").groupBy("p").agg(
            F.sum("w").alias("n")).collect()} if not rows or rows[-1][2] else {}
        best = min(left, key=lambda p: (-adds.get(p, 0), left[p], p))
        films, price = films + adds.get(best, 0), price + left.pop(best)
        rows.append((len(rows) + 1, best, adds.get(best, 0), films, price))
        open_sets = open_sets.where(~F.array_contains("ps", best))
    return spark.createDataFrame(
        rows, "position int, id_streaming string, new_films bigint, total_films bigint, total_price double")


def comparable_title(c: str) -> Column:
    """A title without outer white space and in lower case."""
    return F.lower(unicode_trim(F.col(c)))


def film_titles(src: Lake) -> DataFrame:
    """Rows (id, k): every film's original and localised titles, made comparable."""
    titles = src.film_details.select("id", comparable_title("original_title").alias("k")).unionByName(
        typed_listing(src.listing_raw).select(F.col("film_id").alias("id"), comparable_title("title").alias("k")))
    return titles.where(F.col("k").isNotNull())


def award_film_links(spark: SparkSession, lake: str) -> DataFrame:
    """The film of each nominated title and year, where exactly one film has both.

    Titles are compared without outer white space and in lower case, against
    the original titles and the localised titles of the listing.
    """
    src = Lake(spark, lake)
    nominated = src.award_nominations.where(
        (F.col("_c0") != AWARDS_HEADER_FIRST) & (F.col("_c5") != NULL_TOKEN)
    ).groupBy(F.col("_c0").alias("year_film"), F.col("_c5").alias("title")).agg(
        F.count(F.lit(1)).alias("n_nominations"), F.count_if(is_award_win("_c5", "_c6")).alias("n_wins")
    ).withColumn("k", comparable_title("title"))
    years = src.film_details.where(F.length("release_date") > 0).select(
        "id", F.substring("release_date", 1, 4).alias("year_film")).distinct()
    wanted = nominated.select("year_film", "k").distinct()
    matches = film_titles(src).join(wanted.select("k").distinct(), "k", "left_semi").distinct().join(
        years, "id").join(wanted, ["year_film", "k"], "left_semi")
    found = matches.groupBy("year_film", "k").agg(F.count_distinct("id").alias("n"), F.min("id").alias("id"))
    return nominated.join(found, ["year_film", "k"], "left").select(
        "year_film", "title", "n_nominations", "n_wins", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_candidates"),
        F.when(F.col("n") == 1, F.col("id")).alias("id_filme"),
    )


def award_title_suggestions(spark: SparkSession, lake: str, chars_per_edit: int = 5) -> DataFrame:
    """The films most likely meant by nominated titles and years that match none.

    All films whose title is nearest are suggested, of any year, if it takes no
    more than one edit for every ``chars_per_edit`` characters of the title.
    """
    titles = film_titles(Lake(spark, lake)).distinct()
    missed = award_film_links(spark, lake).where("n_candidates = 0").select("year_film", "title", comparable_title("title").alias("text"))
    near = near_texts(missed, titles.select(F.col("k").alias("text")), chars_per_edit)
    return missed.join(near, "text").join(titles.withColumnRenamed("k", "near"), "near").select(
        "year_film", "title", F.col("id").alias("id_filme"), "edits").distinct()


# --- reference SQL (DuckDB) over the landed tables ---------------------------

PROVIDER_PRICE_HISTORY_SQL = """
WITH o AS (
  SELECT id_streaming, watch_region, observed_at, arg_max(valor_streaming, observation_id) AS v
  FROM provider_prices WHERE valor_streaming IS NOT NULL AND NOT isnan(valor_streaming) GROUP BY ALL),
c AS (SELECT *, lag(v) OVER (PARTITION BY id_streaming, watch_region ORDER BY observed_at) AS p FROM o)
SELECT id_streaming, watch_region, observed_at AS valid_from,
       lead(observed_at) OVER (PARTITION BY id_streaming, watch_region ORDER BY observed_at) AS valid_to,
       v AS valor_streaming
FROM c WHERE v IS DISTINCT FROM p
"""

AWARD_FILM_LINKS_SQL = r"""
WITH n AS (
  SELECT _c0 AS year_film, _c5 AS title, count(*) AS n_nominations,
         count(*) FILTER (WHERE _c6 IS NOT NULL AND _c6 NOT IN ('False', 'winner')) AS n_wins
  FROM award_nominations WHERE _c0 <> 'year_film' AND _c5 <> 'null' GROUP BY ALL),
t AS (
  SELECT id, original_title AS title FROM film_details
  UNION SELECT TRY_CAST(_c0 AS BIGINT), _c1 FROM listing_raw
  WHERE regexp_full_match(_c0, '[0-9]+') AND TRY_CAST(_c0 AS BIGINT) <> 0 AND _c2 IS NOT NULL),
m AS (
  SELECT DISTINCT d.id, substr(release_date, 1, 4) AS y, lower(regexp_replace(t.title, '^\s+|\s+$', '', 'g')) AS k
  FROM t JOIN film_details d ON d.id = t.id WHERE release_date <> '')
SELECT year_film, title, n_nominations, n_wins, count(m.id) AS n_candidates,
       CASE WHEN count(m.id) = 1 THEN min(m.id) END AS id_filme
FROM n LEFT JOIN m ON m.y = year_film AND m.k = lower(regexp_replace(n.title, '^\s+|\s+$', '', 'g'))
GROUP BY ALL
"""
