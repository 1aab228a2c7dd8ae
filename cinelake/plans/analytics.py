"""Reports over the model: providers, genres, people and studios.

Scale notes:

* The provider table is a fixed-size dimension (it does not grow with the
  catalogue), so it is the only side broadcast by hint.
* Per-provider work is grouped with partial aggregation; the largest
  provider holds a tenth or more of the listing, and partial aggregates
  keep it from landing in one task.
* Per-group top-k uses a row-number filter, which Spark plans with a
  partial group limit before the shuffle.
* Provider-pair overlap is computed from each film's provider set: films
  are first grouped by their set, so pairs are emitted once per distinct
  set, not once per film.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.columns import first_match, is_director, is_lead, unicode_trim, year_of_date_text
from cinelake.operators.ranking import global_rank, top_k, top_k_per_group
from cinelake.plans.films import build_film_dimension, clean_details
from cinelake.plans.listing import film_provider_pairs
from cinelake.schemas import DETAILS_COLUMNS
from cinelake.session import warehouse_dir
from cinelake.sources.lake import Lake
from cinelake.sources.sinks import publish_table


def _providers(lake: Lake) -> DataFrame:
    """The provider dimension: fixed size, safe to broadcast."""
    return F.broadcast(lake.providers.select("id_streaming", "nome_streaming", "valor_streaming"))


def film_genre_names(details: DataFrame) -> DataFrame:
    """Distinct (film_id, genre) over every details row's non-NULL genre names."""
    return (
        details.select(F.col("id").alias("film_id"), F.explode("genres.name").alias("genre"))
        .where(F.col("genre").isNotNull())
        .distinct()
    )


def _cast_appearances(credits: DataFrame) -> DataFrame:
    """(film_id, person_id) for every cast element with a person id."""
    return credits.select(F.col("id").alias("film_id"), F.explode("cast.id").alias("person_id")).where(
        F.col("person_id").isNotNull()
    )


# --- provider reports --------------------------------------------------------

def genres_per_film(spark: SparkSession, lake: str) -> DataFrame:
    """Genre elements per cleaned film, over all its kept rows."""
    clean = clean_details(Lake(spark, lake).film_details, ["id", "original_title", "imdb_id", "genres"])
    counts = clean.groupBy("id_filme").agg(F.sum(F.array_size("genres")).alias("n_genres"))
    return counts.where(F.col("n_genres") > 0).select("id_filme", F.col("n_genres").cast("bigint").alias("n_genres"))


def provider_top_films(spark: SparkSession, lake: str, k: int = 10) -> DataFrame:
    """Each provider's k most popular listed films."""
    src = Lake(spark, lake)
    pairs = film_provider_pairs(src.listing_raw)
    popularity = src.film_details.groupBy(F.col("id").alias("film_id")).agg(F.max("popularity").alias("popularity"))
    scored = pairs.join(popularity.where(F.col("popularity").isNotNull()), on="film_id", how="inner")
    top = top_k_per_group(scored, ["provider_id"], k, [F.col("popularity").desc(), F.col("film_id").asc()])
    names = _providers(src).select(F.col("id_streaming").alias("provider_id"), "nome_streaming")
    return top.join(names, on="provider_id", how="left").select(
        "provider_id", "rank", "film_id", "popularity", "nome_streaming"
    )


def provider_genre_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Distinct films per provider and genre."""
    src = Lake(spark, lake)
    joined = film_provider_pairs(src.listing_raw).join(film_genre_names(src.film_details), on="film_id")
    return joined.groupBy("provider_id", "genre").agg(F.count(F.lit(1)).alias("n_films"))


def cheapest_provider_per_film(spark: SparkSession, lake: str) -> DataFrame:
    """Cheapest known provider carrying each listed film, and how many carry it."""
    src = Lake(spark, lake)
    priced = film_provider_pairs(src.listing_raw).join(
        _providers(src).select(F.col("id_streaming").alias("provider_id"), "valor_streaming"),
        on="provider_id", how="inner",
    )
    agg = priced.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n_providers"),
        F.min(F.struct("valor_streaming", "provider_id")).alias("best"),
    )
    return agg.select(
        "film_id", "n_providers",
        F.col("best.provider_id").alias("cheapest_provider"), F.col("best.valor_streaming").alias("price"),
    )


def film_ratings(details: DataFrame) -> DataFrame:
    """Average non-NULL vote_average per film over its distinct details rows.

    Identical repeated rows count once: rows are keyed by a hash of every
    column, so the dedup shuffles three narrow columns, not whole rows.
    """
    whole = F.to_json(F.struct(*[F.col(c) for c in DETAILS_COLUMNS]), {"ignoreNullFields": "false"})
    row_hash = F.xxhash64(whole)  # of the columns themselves it would skip NULLs, so that different rows could agree
    distinct_rows = details.select(F.col("id").alias("film_id"), row_hash.alias("h"), "vote_average").distinct()
    return distinct_rows.groupBy("film_id").agg(F.avg("vote_average").alias("rating"))


def provider_catalog_value(spark: SparkSession, lake: str) -> DataFrame:
    """Films carried, their average rating and the price per film, per provider."""
    src = Lake(spark, lake)
    rated = film_provider_pairs(src.listing_raw).join(film_ratings(src.film_details), on="film_id", how="left")
    per_provider = rated.groupBy(F.col("provider_id").alias("id_streaming")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")
    )
    out = src.providers.join(per_provider, on="id_streaming", how="left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return out.select(
        "id_streaming", "nome_streaming", n.cast("bigint").alias("n_films"), "avg_rating",
        F.when(n > 0, F.col("valor_streaming") / n).alias("price_per_film"),
    )


def catalog_overlap(pairs: DataFrame) -> DataFrame:
    """Shared films, union size and Jaccard for each pair of providers.

    Films are grouped by their set of providers first; pairs are then
    emitted once per distinct set and weighted by its number of films.
    """
    sets = pairs.groupBy("film_id").agg(F.array_sort(F.collect_set("provider_id")).alias("ps"))
    weights = sets.where(F.size("ps") >= 2).groupBy("ps").agg(F.count(F.lit(1)).alias("w"))
    pair_weights = (
        weights.select("w", F.posexplode("ps").alias("i", "provider_a"), "ps")
        .select("w", "provider_a", F.explode(F.slice("ps", F.col("i") + 2, F.size("ps"))).alias("provider_b"))
    )
    shared = pair_weights.groupBy("provider_a", "provider_b").agg(F.sum("w").alias("shared"))
    sizes = pairs.groupBy("provider_id").agg(F.count(F.lit(1)).alias("n"))
    sized = shared.join(
        sizes.select(F.col("provider_id").alias("provider_a"), F.col("n").alias("na")), "provider_a"
    ).join(sizes.select(F.col("provider_id").alias("provider_b"), F.col("n").alias("nb")), "provider_b")
    union_size = F.col("na") + F.col("nb") - F.col("shared")
    return sized.select(
        "provider_a", "provider_b", F.col("shared").cast("bigint").alias("shared"),
        union_size.cast("bigint").alias("union_size"), (F.col("shared") / union_size).alias("jaccard"),
    )


def provider_catalog_overlap(spark: SparkSession, lake: str) -> DataFrame:
    """Exact catalogue overlap of each pair of providers sharing a film."""
    return catalog_overlap(film_provider_pairs(Lake(spark, lake).listing_raw))


def film_provider_bridge(spark: SparkSession, lake: str, warehouse: str | None = None) -> DataFrame:
    """Publish which cleaned films each provider carries (``d_filme_streaming``)."""
    root = warehouse or warehouse_dir(spark)
    src = Lake(spark, lake)
    films = src.film_details.where(F.col("imdb_id").isNotNull()).select(F.col("id").alias("film_id")).distinct()
    kept = film_provider_pairs(src.listing_raw).join(films, on="film_id", how="left_semi")
    bridge = kept.join(
        _providers(src).withColumnRenamed("id_streaming", "provider_id"), on="provider_id", how="left"
    ).select(
        F.col("film_id").alias("id_filme"), F.col("provider_id").alias("id_streaming"),
        "nome_streaming", "valor_streaming",
    )
    path = publish_table(bridge, "d_filme_streaming", root)
    return spark.read.parquet(path)


# --- people and studios ------------------------------------------------------

def director_filmography(spark: SparkSession, lake: str) -> DataFrame:
    """Films, average rating and award wins per director."""
    src = Lake(spark, lake)
    director = first_match("crew", is_director)
    directed = src.film_credits.select(
        F.col("id").alias("id_filme"), director["id"].alias("diretor_id"), director["name"].alias("name")
    ).where(F.col("diretor_id").isNotNull())
    details = src.film_details.withColumn("overview", F.lit(None).cast("string"))  # synopses are not read
    dim = build_film_dimension(details, src.film_credits, src.award_nominations).select(
        "id_filme", "nota", "qtd_oscar"
    )
    stats = directed.join(dim, on="id_filme", how="left").groupBy("diretor_id").agg(
        F.count_distinct("id_filme").alias("n_films"),
        F.avg("nota").alias("avg_rating"),
        F.coalesce(F.sum(F.coalesce("qtd_oscar", F.lit(0))), F.lit(0)).cast("bigint").alias("total_wins"),
    )
    names = (
        directed.where(F.col("name").isNotNull())
        .groupBy("diretor_id", "name").agg(F.count(F.lit(1)).alias("c"))
        .groupBy("diretor_id").agg(F.min(F.struct((-F.col("c")).alias("neg"), "name")).alias("m"))
        .select("diretor_id", F.col("m.name").alias("name"))
    )
    return stats.join(names, on="diretor_id", how="left").select(
        "diretor_id", "name", "n_films", "avg_rating", "total_wins"
    )


def actor_lead_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Films each person appears in, and films they lead."""
    credits = Lake(spark, lake).film_credits
    lead_id = first_match("cast", is_lead)["id"]
    rows = credits.select(
        F.col("id").alias("film_id"), lead_id.alias("lead_id"), F.explode("cast.id").alias("person_id")
    ).where(F.col("person_id").isNotNull())
    per_person_film = rows.groupBy("person_id", "film_id").agg(
        F.max(F.coalesce(F.col("person_id") == F.col("lead_id"), F.lit(False))).alias("leads")
    )
    return per_person_film.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_films"), F.count_if("leads").alias("n_leads")
    )


def studio_rankings(spark: SparkSession, lake: str) -> DataFrame:
    """Production companies ranked by total revenue of their cleaned films."""
    clean = clean_details(
        Lake(spark, lake).film_details,
        ["id", "original_title", "imdb_id", "budget", "revenue", "production_companies"],
    )
    worked = clean.select(
        "id_filme", "nome_filme", "orcamento", "receita",
        F.explode(F.array_distinct("production_companies.id")).alias("company_id"),
    ).where(F.col("company_id").isNotNull())
    totals = worked.groupBy("company_id").agg(
        F.count_distinct("id_filme").alias("n_films"),
        F.sum(F.coalesce("orcamento", F.lit(0))).cast("bigint").alias("total_budget"),
        F.sum(F.coalesce("receita", F.lit(0))).cast("bigint").alias("total_revenue"),
    )
    ranked = global_rank(totals, [F.col("total_revenue").desc(), F.col("company_id").asc()])
    return ranked.select("company_id", "n_films", "total_budget", "total_revenue", "rank")


def genre_year_trends(spark: SparkSession, lake: str) -> DataFrame:
    """Films, average runtime and rating per genre and release year."""
    clean = clean_details(
        Lake(spark, lake).film_details,
        ["id", "original_title", "imdb_id", "release_date", "runtime", "vote_average", "genres"],
    )
    rows = clean.select(
        year_of_date_text("data_lancamento").alias("year"), "duracao", "nota",
        F.explode("genres.name").alias("genre"),
    ).where(F.col("year").isNotNull() & F.col("genre").isNotNull())
    return rows.groupBy("genre", "year").agg(
        F.count(F.lit(1)).alias("n_films"), F.avg("duracao").alias("avg_runtime"), F.avg("nota").alias("avg_rating")
    )


def director_also_actor(spark: SparkSession, lake: str) -> DataFrame:
    """Films whose director also appears in the cast, with the best billing."""
    credits = Lake(spark, lake).film_credits
    director = first_match("crew", lambda m: is_director(m) & m["id"].isNotNull())
    with_director = credits.select(F.col("id").alias("id_filme"), director["id"].alias("diretor_id"), "cast")
    in_cast = F.filter("cast", lambda m: m["id"] == F.col("diretor_id"))
    return with_director.where(F.size(in_cast) > 0).select(
        "id_filme", "diretor_id", F.array_min(F.transform(in_cast, lambda m: m["order"])).alias("cast_order")
    )


def title_collisions(spark: SparkSession, lake: str) -> DataFrame:
    """Titles carried by several film ids."""
    details = Lake(spark, lake).film_details
    pairs = details.where(F.col("original_title").isNotNull()).select(
        F.col("original_title").alias("title"), "id"
    ).distinct()
    grouped = pairs.groupBy("title").agg(F.count(F.lit(1)).alias("n_ids"), F.collect_list("id").alias("ids"))
    return grouped.where(F.col("n_ids") >= 2).select("title", "n_ids", F.array_sort("ids").alias("ids"))


def duplicate_details_report(spark: SparkSession, lake: str) -> DataFrame:
    """Film ids stored more than once, and how their copies differ."""
    details = Lake(spark, lake).film_details
    row = F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in DETAILS_COLUMNS]), {"ignoreNullFields": "false"}))
    agg = details.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("original_title").alias("n_titles"),
        F.count_if(F.col("imdb_id").isNull()).alias("n_null_imdb"),
        F.min(row).alias("lo"),
        F.max(row).alias("hi"),
    )
    return agg.where(F.col("n_rows") >= 2).select(
        "id", "n_rows", "n_titles", "n_null_imdb", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")
    )


def top_cast_persons(spark: SparkSession, lake: str, k: int = 100) -> DataFrame:
    """The k persons appearing in the most films' casts."""
    appearances = _cast_appearances(Lake(spark, lake).film_credits).distinct()
    counts = appearances.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_films"))
    return top_k(counts, k, [F.col("n_films").desc(), F.col("person_id").asc()]).select(
        "rank", "person_id", "n_films"
    )


def award_title_mismatches(spark: SparkSession, lake: str) -> DataFrame:
    """Award titles matching no film exactly, and whether a loose match exists."""
    src = Lake(spark, lake)
    noms = src.award_nominations.where(
        F.coalesce(F.col("_c0") != "year_film", F.lit(True))
        & F.col("_c5").isNotNull() & (F.col("_c5") != "null")
    )
    per_title = noms.groupBy(F.col("_c5").alias("title")).agg(F.count(F.lit(1)).alias("n_nominations"))
    film_titles = src.film_details.select(F.col("original_title").alias("title")).where(
        F.col("title").isNotNull()
    ).distinct()
    unmatched = per_title.join(film_titles, on="title", how="left_anti")
    loose = film_titles.select(F.lower(unicode_trim(F.col("title"))).alias("k")).distinct()
    keyed = unmatched.withColumn("k", F.lower(unicode_trim(F.col("title"))))
    return keyed.join(loose.withColumn("hit", F.lit(True)), on="k", how="left").select(
        "title", "n_nominations", F.coalesce("hit", F.lit(False)).alias("fuzzy_match")
    )


# --- reference SQL (DuckDB) over the landed tables ---------------------------

_CLEAN = """
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, original_title ORDER BY (imdb_id IS NOT NULL) DESC,
        imdb_id DESC NULLS LAST, original_language DESC NULLS LAST, budget DESC NULLS LAST,
        revenue DESC NULLS LAST, popularity DESC NULLS LAST, release_date DESC NULLS LAST,
        runtime DESC NULLS LAST, vote_average DESC NULLS LAST, vote_count DESC NULLS LAST) AS rn
    FROM film_details)
  WHERE rn = 1 AND imdb_id IS NOT NULL)"""

_PAIRS = """
pairs AS (
  SELECT DISTINCT CAST(_c0 AS BIGINT) AS film_id, _c2 AS provider_id FROM listing_raw
  WHERE regexp_full_match(_c0, '[0-9]+') AND TRY_CAST(_c0 AS BIGINT) <> 0 AND _c2 IS NOT NULL)"""

GENRES_PER_FILM_SQL = f"""
WITH {_CLEAN}
SELECT id AS id_filme, CAST(sum(len(genres)) AS BIGINT) AS n_genres FROM clean
GROUP BY id HAVING sum(len(genres)) > 0
"""

PROVIDER_TOP_FILMS_SQL = f"""
WITH {_PAIRS},
pop AS (SELECT id AS film_id, max(popularity) AS popularity FROM film_details GROUP BY id),
ranked AS (
  SELECT provider_id, film_id, popularity,
         row_number() OVER (PARTITION BY provider_id ORDER BY popularity DESC, film_id) AS rank
  FROM pairs JOIN pop USING (film_id) WHERE popularity IS NOT NULL)
SELECT provider_id, CAST(rank AS INTEGER) AS rank, film_id, popularity, p.nome_streaming
FROM ranked LEFT JOIN providers p ON p.id_streaming = ranked.provider_id
WHERE rank <= 10
"""

PROVIDER_GENRE_COUNTS_SQL = f"""
WITH {_PAIRS},
fg AS (SELECT DISTINCT id AS film_id, g.name AS genre FROM (SELECT id, unnest(genres) AS g FROM film_details)
       WHERE g.name IS NOT NULL)
SELECT provider_id, genre, count(*) AS n_films FROM pairs JOIN fg USING (film_id) GROUP BY ALL
"""

CHEAPEST_PROVIDER_PER_FILM_SQL = f"""
WITH {_PAIRS}
SELECT film_id, count(*) AS n_providers,
       arg_min(id_streaming, (valor_streaming, id_streaming)) AS cheapest_provider,
       min(valor_streaming) AS price
FROM pairs JOIN providers ON providers.id_streaming = pairs.provider_id
GROUP BY film_id
"""

PROVIDER_CATALOG_VALUE_SQL = f"""
WITH {_PAIRS},
rating AS (SELECT id AS film_id, avg(vote_average) AS rating FROM (SELECT DISTINCT * FROM film_details) GROUP BY id),
per AS (SELECT provider_id, count(*) AS n, avg(rating) AS avg_rating
        FROM pairs LEFT JOIN rating USING (film_id) GROUP BY provider_id)
SELECT id_streaming, nome_streaming, coalesce(n, 0) AS n_films, avg_rating,
       CASE WHEN coalesce(n, 0) > 0 THEN valor_streaming / n END AS price_per_film
FROM providers LEFT JOIN per ON per.provider_id = providers.id_streaming
"""

PROVIDER_CATALOG_OVERLAP_SQL = f"""
WITH {_PAIRS},
sizes AS (SELECT provider_id, count(*) AS n FROM pairs GROUP BY ALL),
shared AS (SELECT a.provider_id AS provider_a, b.provider_id AS provider_b, count(*) AS shared
           FROM pairs a JOIN pairs b ON a.film_id = b.film_id AND a.provider_id < b.provider_id
           GROUP BY ALL)
SELECT provider_a, provider_b, shared, sa.n + sb.n - shared AS union_size,
       shared / (sa.n + sb.n - shared) AS jaccard
FROM shared JOIN sizes sa ON sa.provider_id = provider_a JOIN sizes sb ON sb.provider_id = provider_b
"""

FILM_PROVIDER_BRIDGE_SQL = f"""
WITH {_PAIRS}, {_CLEAN}
SELECT film_id AS id_filme, provider_id AS id_streaming, p.nome_streaming, p.valor_streaming
FROM pairs LEFT JOIN providers p ON p.id_streaming = pairs.provider_id
WHERE film_id IN (SELECT id FROM clean)
"""

DIRECTOR_FILMOGRAPHY_SQL = f"""
WITH {_CLEAN},
directed AS (
  SELECT id AS id_filme, d['id'] AS diretor_id, d['name'] AS name FROM (
    SELECT id, list_filter(crew, lambda x: x.department = 'Directing' AND x.job = 'Director')[1] AS d
    FROM film_credits)
  WHERE d['id'] IS NOT NULL),
wins AS (
  SELECT _c5 AS title, count(*) AS w FROM award_nominations
  WHERE coalesce(_c6, 'False') NOT IN ('False', 'winner') AND _c5 IS NOT NULL AND _c5 <> 'null'
  GROUP BY _c5),
dim AS (SELECT c.id AS id_filme, c.vote_average AS nota, w.w AS qtd_oscar
        FROM clean c LEFT JOIN wins w ON w.title = c.original_title),
stats AS (
  SELECT diretor_id, count(DISTINCT directed.id_filme) AS n_films, avg(nota) AS avg_rating,
         CAST(coalesce(sum(coalesce(qtd_oscar, 0)), 0) AS BIGINT) AS total_wins
  FROM directed LEFT JOIN dim USING (id_filme) GROUP BY diretor_id),
names AS (
  SELECT diretor_id, arg_min(name, (-c, name)) AS name FROM (
    SELECT diretor_id, name, count(*) AS c FROM directed WHERE name IS NOT NULL GROUP BY ALL)
  GROUP BY diretor_id)
SELECT diretor_id, names.name, n_films, avg_rating, total_wins
FROM stats LEFT JOIN names USING (diretor_id)
"""

ACTOR_LEAD_COUNTS_SQL = """
WITH r AS (
  SELECT id AS film_id, list_filter("cast", lambda x: x['order'] = 0)[1]['id'] AS lead_id,
         unnest("cast")['id'] AS person_id
  FROM film_credits)
SELECT person_id, count(DISTINCT film_id) AS n_films,
       count(DISTINCT film_id) FILTER (WHERE person_id = lead_id) AS n_leads
FROM r WHERE person_id IS NOT NULL GROUP BY person_id
"""

STUDIO_RANKINGS_SQL = f"""
WITH {_CLEAN},
worked AS (
  SELECT DISTINCT company_id, id, original_title, budget, revenue FROM (
    SELECT id, original_title, budget, revenue, unnest(production_companies)['id'] AS company_id FROM clean)
  WHERE company_id IS NOT NULL),
totals AS (
  SELECT company_id, count(DISTINCT id) AS n_films,
         CAST(sum(coalesce(budget, 0)) AS BIGINT) AS total_budget,
         CAST(sum(coalesce(revenue, 0)) AS BIGINT) AS total_revenue
  FROM worked GROUP BY company_id)
SELECT company_id, n_films, total_budget, total_revenue,
       CAST(row_number() OVER (ORDER BY total_revenue DESC, company_id) AS INTEGER) AS rank
FROM totals
"""

GENRE_YEAR_TRENDS_SQL = f"""
WITH {_CLEAN},
r AS (SELECT CAST(substr(release_date, 1, 4) AS INTEGER) AS year, runtime, vote_average,
             unnest(genres)['name'] AS genre
      FROM clean WHERE regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
SELECT genre, year, count(*) AS n_films, avg(runtime) AS avg_runtime, avg(vote_average) AS avg_rating
FROM r WHERE genre IS NOT NULL GROUP BY ALL
"""

DIRECTOR_ALSO_ACTOR_SQL = """
WITH d AS (
  SELECT id, "cast",
         list_filter(crew, lambda x: x.department = 'Directing' AND x.job = 'Director' AND x.id IS NOT NULL)[1]['id'] AS did
  FROM film_credits)
SELECT id AS id_filme, did AS diretor_id,
       list_min(list_transform(list_filter("cast", lambda c: c.id = did), lambda c: c['order'])) AS cast_order
FROM d WHERE len(list_filter("cast", lambda c: c.id = did)) > 0
"""

TITLE_COLLISIONS_SQL = """
SELECT original_title AS title, count(DISTINCT id) AS n_ids, list_sort(list(DISTINCT id)) AS ids
FROM film_details WHERE original_title IS NOT NULL
GROUP BY original_title HAVING count(DISTINCT id) >= 2
"""

DUPLICATE_DETAILS_REPORT_SQL = """
SELECT id, count(*) AS n_rows, count(DISTINCT original_title) AS n_titles,
       count(*) FILTER (WHERE imdb_id IS NULL) AS n_null_imdb,
       count(DISTINCT film_details) = 1 AS identical
FROM film_details GROUP BY id HAVING count(*) >= 2
"""

TOP_CAST_PERSONS_SQL = """
WITH a AS (SELECT DISTINCT id AS film_id, unnest("cast")['id'] AS person_id FROM film_credits),
c AS (SELECT person_id, count(*) AS n_films FROM a WHERE person_id IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n_films DESC, person_id) AS INTEGER) AS rank, person_id, n_films
FROM c ORDER BY n_films DESC, person_id LIMIT 100
"""

AWARD_TITLE_MISMATCHES_SQL = r"""
WITH n AS (
  SELECT _c5 AS title, count(*) AS n_nominations FROM award_nominations
  WHERE _c0 IS DISTINCT FROM 'year_film' AND _c5 IS NOT NULL AND _c5 <> 'null' GROUP BY _c5),
t AS (SELECT DISTINCT original_title FROM film_details WHERE original_title IS NOT NULL),
k AS (SELECT DISTINCT lower(regexp_replace(original_title, '^\s+|\s+$', '', 'g')) AS k FROM t)
SELECT title, n_nominations,
       lower(regexp_replace(title, '^\s+|\s+$', '', 'g')) IN (SELECT k FROM k) AS fuzzy_match
FROM n WHERE title NOT IN (SELECT original_title FROM t)
"""
