"""The film model: cleaned details, film dimension, genre bridge and awards.

Design notes for scale:

* Details are deduplicated by one aggregation on (id, title) with map-side
  partial aggregation; the winner is chosen inside the aggregation buffer,
  so no window sort of the whole table is needed.
* The studio, lead actor and director are picked from their arrays in
  place (``filter`` + ``get``): no explode, no window, no extra shuffle.
* Credits are scanned once, projected to (id, lead, director) and grouped
  by id; the join on id reuses that grouping's partitioning.
* Award wins are counted per title before the join, so the join sees one
  row per title.  No side is broadcast by hint; adaptive execution may
  broadcast a side whose measured size is under the session threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.columns import (
    AWARDS_HEADER_FIRST,
    NULL_TOKEN,
    first_match,
    flag_to_boolean,
    is_award_win,
    is_director,
    is_lead,
    strict_int,
)
from cinelake.operators.relational import dedup_by_key, rename_columns
from cinelake.schemas import (
    DETAILS_CLEAN_COLUMNS,
    DETAILS_COLUMNS,
    DETAILS_RENAMES,
    FILM_DIMENSION_COLUMNS,
    PROVIDERS,
)
from cinelake.session import cut_lineage, warehouse_dir
from cinelake.sources.lake import Lake
from cinelake.sources.readers import inline_table
from cinelake.sources.sinks import publish_table

DETAILS_KEY = ["id", "original_title"]

# Cheap scalar columns that tell stored copies of a film apart.
TIE_BREAK_COLUMNS = ["imdb_id", "original_language", "budget", "revenue", "popularity", "release_date",
                     "runtime", "vote_average", "vote_count"]


# --- DataFrame-level building blocks ----------------------------------------

def copy_preference(details: DataFrame) -> list:
    """Which stored copy of an (id, title) group wins.

    A copy with an imdb_id beats one without; among the rest, the copy with
    the greatest tuple of its scalar attributes (in ``TIE_BREAK_COLUMNS``
    order, NULL lowest) wins.  The rule does not depend on which columns a
    job reads, so every job keeps the same copy, and it avoids the long
    text and array columns, so a job that does not need them does not read
    them.
    """
    scalars = [F.col(c) for c in TIE_BREAK_COLUMNS if c in details.columns]
    return [F.col("imdb_id").isNotNull().alias("_has_imdb"), F.struct(*scalars).alias("_tie")]


def dedup_details(details: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per exact (id, original_title), preferring a non-NULL imdb_id.

    A NULL title is a value of its own.  ``columns`` projects the details
    first so the aggregation carries only what the caller needs.
    """
    cols = columns or [c for c in DETAILS_COLUMNS if c in details.columns]
    for needed in ("id", "original_title", "imdb_id"):
        if needed not in cols:
            cols = [*cols, needed]
    ranked = details.select(*cols, *copy_preference(details))
    deduped = dedup_by_key(ranked, DETAILS_KEY, prefer=[F.col("_has_imdb"), F.col("_tie")])
    return deduped.drop("_has_imdb", "_tie")


def clean_details(details: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Deduplicate, **then** drop NULL imdb_id (empty is kept), then rename.

    The order matters: a group whose kept row has a NULL imdb_id vanishes,
    and one id under two titles stays as two rows.
    """
    deduped = dedup_details(details, columns)
    kept = deduped.where(F.col("imdb_id").isNotNull())
    renamed = rename_columns(kept, DETAILS_RENAMES)
    order = [c for c in DETAILS_CLEAN_COLUMNS if c in renamed.columns]
    order += [c for c in renamed.columns if c not in order]
    return renamed.select(*order)


def genres_of(clean: DataFrame) -> DataFrame:
    """One row per genre element of each cleaned film (a bag)."""
    return clean.select("id_filme", F.explode("genres").alias("g")).select(
        "id_filme", F.col("g.name").alias("nome_do_genero")
    )


def studio_of(production_companies) -> "F.Column":
    """Name of the first production company in array order."""
    return F.get(production_companies, 0)["name"]


def lead_and_director(credits: DataFrame) -> DataFrame:
    """Per credits row: lead (first cast member with order 0) and director.

    The director is the first crew member whose department is 'Directing'
    and job is 'Director', exactly.
    """
    lead = first_match("cast", is_lead)
    director = first_match("crew", is_director)
    return credits.select(
        F.col("id").alias("id_filme"),
        lead["name"].alias("protagonista"),
        lead["id"].alias("protagonista_id"),
        director["name"].alias("diretor"),
        director["id"].alias("diretor_id"),
    )


def award_wins(awards: DataFrame) -> DataFrame:
    """Winning rows per film title, exactly as written."""
    return (
        awards.where(is_award_win("_c5", "_c6"))
        .groupBy(F.col("_c5").alias("nome_filme"))
        .agg(F.count(F.lit(1)).alias("qtd_oscar"))
    )


def build_film_dimension(details: DataFrame, credits: DataFrame, awards: DataFrame) -> DataFrame:
    """Cleaned details with studio, lead actor, director and award wins."""
    cols = [c for c in DETAILS_COLUMNS if c not in ("genres", "production_companies")]
    pre = details.select(*cols, studio_of(F.col("production_companies")).alias("estudio"),
                         *copy_preference(details))
    deduped = dedup_by_key(pre, DETAILS_KEY, prefer=[F.col("_has_imdb"), F.col("_tie")]).drop(
        "_has_imdb", "_tie"
    )
    kept = deduped.where(F.col("imdb_id").isNotNull())
    clean = rename_columns(kept, DETAILS_RENAMES)

    # Credits are unique per id; grouping by id keeps that true even if a
    # film was landed twice, and the join reuses the grouping's partitioning.
    people = (
        lead_and_director(credits)
        .groupBy("id_filme")
        .agg(F.max(F.struct("protagonista", "diretor")).alias("p"))
        .select("id_filme", F.col("p.protagonista").alias("protagonista"), F.col("p.diretor").alias("diretor"))
    )
    enriched = clean.join(people, on="id_filme", how="left").join(award_wins(awards), on="nome_filme", how="left")
    return enriched.select(*FILM_DIMENSION_COLUMNS)


def early_stage_counts(details: DataFrame) -> DataFrame:
    """One row: raw rows, (id, title) groups, and groups kept by the imdb filter.

    Reads only the key columns and imdb_id; one aggregation over the groups.
    """
    groups = details.groupBy(*DETAILS_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("imdb_id").isNotNull()).alias("keep"),
    )
    return groups.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("raw"),
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(F.col("keep")).alias("imdb_filtered"),
    )


def stage_counts(details: DataFrame, credits: DataFrame, awards: DataFrame) -> DataFrame:
    """Rows at each stage of the film dimension build (stage, n).

    Raw, deduplicated and filtered counts come from one aggregation over
    the (id, title) groups; the enriched count is the row count of the
    dimension itself, so any fan-out from a join would show.
    """
    early = early_stage_counts(details).select(
        F.inline(F.array(
            F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("n")),
            F.struct(F.lit("deduplicated").alias("stage"), F.col("deduplicated").cast("bigint").alias("n")),
            F.struct(F.lit("imdb_filtered").alias("stage"), F.col("imdb_filtered").cast("bigint").alias("n")),
            F.struct(F.lit("renamed").alias("stage"), F.col("imdb_filtered").cast("bigint").alias("n")),
        ))
    )
    # Stored with all its columns but the synopses, as Spark leaves joins out of a mere count.
    dimension = cut_lineage(build_film_dimension(details.withColumn("overview", F.lit(None).cast("string")), credits, awards))
    enriched = dimension.agg(
        F.lit("enriched").alias("stage"), F.count(F.lit(1)).cast("bigint").alias("n")
    )
    return early.unionByName(enriched)


def typed_awards(awards: DataFrame) -> DataFrame:
    """Award nominations as typed rows; header lines dropped, repeats kept."""
    return awards.where(
        F.coalesce(F.col("_c0") != AWARDS_HEADER_FIRST, F.lit(True))
    ).select(
        strict_int("_c0").alias("year_film"),
        strict_int("_c1").alias("year_ceremony"),
        strict_int("_c2").alias("ceremony"),
        F.col("_c3").alias("category"),
        F.col("_c4").alias("nominee"),
        F.when(F.col("_c5") == NULL_TOKEN, F.lit(None).cast("string")).otherwise(F.col("_c5")).alias("film"),
        flag_to_boolean("_c6").alias("winner"),
    )


# --- jobs over a lake folder -------------------------------------------------

def details_clean(spark: SparkSession, lake: str) -> DataFrame:
    """Cleaned details: one row per (id, title), films without IMDb id dropped."""
    return clean_details(Lake(spark, lake).film_details).select(*DETAILS_CLEAN_COLUMNS)


def film_dimension(spark: SparkSession, lake: str, warehouse: str | None = None) -> DataFrame:
    """Build and publish the film dimension; returns the published rows.

    The dimension replaces rows and schema of table ``film_dimension``
    atomically.  Row counts after dedup, imdb filter, rename and joins are
    published as ``film_dimension_audit`` (the first two from one narrow
    aggregation over the details keys, the last from the written rows);
    the job fails before the table goes live if the joins changed the cleaned row count.
    """
    root = warehouse or warehouse_dir(spark)
    src = Lake(spark, lake)
    counts: dict[str, int] = {}

    def check_rows(written: DataFrame) -> None:
        # One job: the stage counts from the details keys and the written row count.
        stages = early_stage_counts(src.film_details).select(F.inline(F.array(
            F.struct(F.lit("deduplicated").alias("stage"), F.col("deduplicated").cast("bigint").alias("n")),
            F.struct(F.lit("imdb_filtered").alias("stage"), F.col("imdb_filtered").cast("bigint").alias("n")),
        ))).unionByName(written.agg(F.lit("enriched").alias("stage"), F.count(F.lit(1)).alias("n")))
        counts.update({row["stage"]: int(row["n"]) for row in stages.collect()})
        if counts["enriched"] != counts["imdb_filtered"]:
            raise RuntimeError(f"film dimension joins changed the row count: {counts}")

    path = publish_table(build_film_dimension(src.film_details, src.film_credits, src.award_nominations),
                         "film_dimension", root, verify=check_rows)
    published = spark.read.parquet(path)
    audit = spark.createDataFrame(
        [("deduplicated", counts["deduplicated"]), ("imdb_filtered", counts["imdb_filtered"]),
         ("renamed", counts["imdb_filtered"]), ("enriched", counts["enriched"])],
        "stage string, n bigint",
    )
    publish_table(audit, "film_dimension_audit", root)
    return published


def genre_bridge(spark: SparkSession, lake: str, warehouse: str | None = None) -> DataFrame:
    """Publish the film-genre bridge ``d_genero``; returns the published rows."""
    root = warehouse or warehouse_dir(spark)
    clean = clean_details(Lake(spark, lake).film_details, ["id", "original_title", "imdb_id", "genres"])
    path = publish_table(genres_of(clean), "d_genero", root)
    return spark.read.parquet(path)


def primary_studio(spark: SparkSession, lake: str) -> DataFrame:
    """Each cleaned film's main studio: the first production company listed."""
    clean = clean_details(
        Lake(spark, lake).film_details, ["id", "original_title", "imdb_id", "production_companies"]
    )
    return clean.select("id_filme", "nome_filme", studio_of(F.col("production_companies")).alias("estudio"))


def lead_actor(spark: SparkSession, lake: str) -> DataFrame:
    """Each film's lead actor: the first cast member billed with order 0."""
    return lead_and_director(Lake(spark, lake).film_credits).select("id_filme", "protagonista", "protagonista_id")


def first_director(spark: SparkSession, lake: str) -> DataFrame:
    """Each film's first crew member directing as 'Director'."""
    return lead_and_director(Lake(spark, lake).film_credits).select("id_filme", "diretor", "diretor_id")


def award_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Award wins per film title, as written in the nominations file."""
    return award_wins(Lake(spark, lake).award_nominations)


def awards_typed(spark: SparkSession, lake: str, warehouse: str | None = None) -> DataFrame:
    """Publish the typed nominations table ``oscar``; returns its rows."""
    root = warehouse or warehouse_dir(spark)
    path = publish_table(typed_awards(Lake(spark, lake).award_nominations), "oscar", root)
    return spark.read.parquet(path)


# The original provider table, written from literal rows:
# (id_streaming, nome_streaming, valor_streaming = monthly price).
DEFAULT_PROVIDERS = [
    ("8", "Netflix", 55.90),
    ("384", "HBO Max", 34.90),
    ("119", "Amazon Prime Video", 14.90),
    ("337", "Disney Plus", 33.90),
]


def seed_providers(spark: SparkSession, rows=None) -> DataFrame:
    """The provider dimension from literal rows, for lakes without a landed table."""
    return inline_table(spark, rows if rows is not None else DEFAULT_PROVIDERS, PROVIDERS)


def provider_dimension(spark: SparkSession, lake: str, warehouse: str | None = None) -> DataFrame:
    """Publish the provider dimension as JSON Lines; a rerun replaces it."""
    root = warehouse or warehouse_dir(spark)
    providers = Lake(spark, lake).providers.select("id_streaming", "nome_streaming", "valor_streaming")
    path = publish_table(providers, "d_streaming", root, fmt="json")
    return spark.read.schema(providers.schema).json(path)


def stage_row_audit(spark: SparkSession, lake: str) -> DataFrame:
    """Rows at each stage of the film dimension build."""
    src = Lake(spark, lake)
    return stage_counts(src.film_details, src.film_credits, src.award_nominations)


def details_profile(spark: SparkSession, lake: str) -> DataFrame:
    """Row count and non-NULL counts of the raw details, in one pass."""
    details = Lake(spark, lake).film_details
    cols = ["id", "imdb_id", "genres", "original_title", "budget", "release_date"]
    return details.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.col(c)).alias(f"n_{c}") for c in cols],
    )


# --- reference SQL (DuckDB) over the landed tables ---------------------------

# The cleaned details: first row per (id, title) preferring a non-NULL imdb_id.
CLEAN_DETAILS_CTE = """
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, original_title ORDER BY (imdb_id IS NOT NULL) DESC,
        imdb_id DESC NULLS LAST, original_language DESC NULLS LAST, budget DESC NULLS LAST,
        revenue DESC NULLS LAST, popularity DESC NULLS LAST, release_date DESC NULLS LAST,
        runtime DESC NULLS LAST, vote_average DESC NULLS LAST, vote_count DESC NULLS LAST) AS rn
    FROM film_details)
  WHERE rn = 1 AND imdb_id IS NOT NULL
)"""

DETAILS_CLEAN_SQL = f"""
WITH {CLEAN_DETAILS_CTE}
SELECT id AS id_filme, original_title AS nome_filme, imdb_id, original_language,
       overview AS sinopse, budget AS orcamento, revenue AS receita, popularity AS popularidade,
       release_date AS data_lancamento, runtime AS duracao, vote_average AS nota, vote_count,
       genres, production_companies
FROM clean
"""

AWARD_COUNTS_SQL = """
SELECT _c5 AS nome_filme, count(*) AS qtd_oscar
FROM award_nominations
WHERE coalesce(_c6, 'False') NOT IN ('False', 'winner') AND _c5 IS NOT NULL AND _c5 <> 'null'
GROUP BY _c5
"""

LEAD_ACTOR_SQL = """
SELECT id AS id_filme,
       list_filter("cast", lambda x: x['order'] = 0)[1]['name'] AS protagonista,
       list_filter("cast", lambda x: x['order'] = 0)[1]['id'] AS protagonista_id
FROM film_credits
"""

FIRST_DIRECTOR_SQL = """
SELECT id AS id_filme,
       list_filter(crew, lambda x: x.department = 'Directing' AND x.job = 'Director')[1]['name'] AS diretor,
       list_filter(crew, lambda x: x.department = 'Directing' AND x.job = 'Director')[1]['id'] AS diretor_id
FROM film_credits
"""

FILM_DIMENSION_SQL = f"""
WITH {CLEAN_DETAILS_CTE},
people AS (
  SELECT id,
         list_filter("cast", lambda x: x['order'] = 0)[1]['name'] AS protagonista,
         list_filter(crew, lambda x: x.department = 'Directing' AND x.job = 'Director')[1]['name'] AS diretor
  FROM film_credits),
wins AS ({AWARD_COUNTS_SQL})
SELECT c.id AS id_filme, c.original_title AS nome_filme, c.imdb_id, c.overview AS sinopse,
       c.budget AS orcamento, c.revenue AS receita, c.popularity AS popularidade,
       c.release_date AS data_lancamento, c.runtime AS duracao, c.vote_average AS nota,
       c.original_language, c.vote_count, c.production_companies[1]['name'] AS estudio,
       p.protagonista, p.diretor, w.qtd_oscar
FROM clean c
LEFT JOIN people p ON p.id = c.id
LEFT JOIN wins w ON w.nome_filme = c.original_title
"""

GENRE_BRIDGE_SQL = f"""
WITH {CLEAN_DETAILS_CTE}
SELECT id AS id_filme, g['name'] AS nome_do_genero
FROM (SELECT id, unnest(genres) AS g FROM clean)
"""

PRIMARY_STUDIO_SQL = f"""
WITH {CLEAN_DETAILS_CTE}
SELECT id AS id_filme, original_title AS nome_filme, production_companies[1]['name'] AS estudio
FROM clean
"""

AWARDS_TYPED_SQL = """
SELECT CASE WHEN regexp_full_match(_c0, '[+-]?[0-9]+') THEN TRY_CAST(_c0 AS INTEGER) END AS year_film,
       CASE WHEN regexp_full_match(_c1, '[+-]?[0-9]+') THEN TRY_CAST(_c1 AS INTEGER) END AS year_ceremony,
       CASE WHEN regexp_full_match(_c2, '[+-]?[0-9]+') THEN TRY_CAST(_c2 AS INTEGER) END AS ceremony,
       _c3 AS category, _c4 AS nominee,
       CASE WHEN _c5 = 'null' THEN NULL ELSE _c5 END AS film,
       CASE WHEN lower(_c6) = 'true' THEN true WHEN lower(_c6) = 'false' THEN false END AS winner
FROM award_nominations
WHERE _c0 IS DISTINCT FROM 'year_film'
"""

PROVIDER_DIMENSION_SQL = "SELECT id_streaming, nome_streaming, valor_streaming FROM providers"

STAGE_ROW_AUDIT_SQL = """
WITH g AS (
  SELECT id, original_title, count(*) AS n, bool_or(imdb_id IS NOT NULL) AS keep
  FROM film_details GROUP BY ALL)
SELECT 'raw' AS stage, (SELECT count(*) FROM film_details) AS n
UNION ALL SELECT 'deduplicated', (SELECT count(*) FROM g)
UNION ALL SELECT 'imdb_filtered', (SELECT count(*) FROM g WHERE keep)
UNION ALL SELECT 'renamed', (SELECT count(*) FROM g WHERE keep)
UNION ALL SELECT 'enriched', (SELECT count(*) FROM g WHERE keep)
"""

DETAILS_PROFILE_SQL = """
SELECT count(*) AS n_rows, count(id) AS n_id, count(imdb_id) AS n_imdb_id, count(genres) AS n_genres,
       count(original_title) AS n_original_title, count(budget) AS n_budget,
       count(release_date) AS n_release_date
FROM film_details
"""
