"""Upkeep of the film model: a refresh recomputes only the films it may change.

Details, credits and the film dimension lie in the same buckets of film ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.storage import size_checked
from cinelake.plans.films import award_wins, build_film_dimension
from cinelake.plans.refresh import refreshed_credits, refreshed_details, upsert_credits, upsert_details
from cinelake.session import cut_lineage, warehouse_dir
from cinelake.sources.buckets import gather_for, publish_buckets, read_buckets, replace_buckets, touched_buckets
from cinelake.sources.lake import Lake

DETAILS, CREDITS, DIMENSION = "filmes_detalhes", "filmes_creditos", "filmes"
#: So many ids of changed films, or half as many titles, go to every task; more are joined by a shuffle.
FEW = 2_000_000


def _films(details: DataFrame, credits: DataFrame, awards: DataFrame) -> DataFrame:
    """The film dimension, for which films are dealt by id only once.

    Copies and credits of a film then meet without another shuffle, and so do its
    wins if the titles that won are few enough to go to every task.
    """
    if award_wins(awards).count() <= FEW // 2:
        awards = F.broadcast(awards)
    return build_film_dimension(details.repartition("id"), credits, awards)


def start_model(details: DataFrame, credits: DataFrame, awards: DataFrame, root: str, buckets: int | None = None) -> DataFrame:
    """Store the whole model in buckets, by default of about 100,000 films; returns the film dimension."""
    buckets = buckets or max(16, details.count() // 100_000)
    stored = publish_buckets(details, DETAILS, root, "id", buckets), publish_buckets(credits, CREDITS, root, "id", buckets)
    return publish_buckets(_films(*stored, awards), DIMENSION, root, "id_filme", buckets)


def changed_wins(dimension: DataFrame, awards: DataFrame) -> DataFrame:
    """Films (id) whose number of award wins is no longer the stored one."""
    now = award_wins(awards).withColumnRenamed("qtd_oscar", "now")
    both = dimension.select("id_filme", "nome_filme", "qtd_oscar").join(now, "nome_filme", "left")
    return both.where(~F.col("qtd_oscar").eqNullSafe(F.col("now"))).select(F.col("id_filme").alias("id"))


def refresh_model(spark: SparkSession, responses: DataFrame, awards: DataFrame, root: str) -> list[int]:
    """Apply refreshed documents and new awards to the stored model; returns the buckets rewritten in the dimension.

    Only films with a refreshed document or another number of wins can change, so
    only their buckets are read and written, and only they are computed anew: the
    other rows of a bucket are copied from file to file.  A run that stopped
    half-way may be repeated: it gives the same model.
    """
    details = cut_lineage(refreshed_details(responses))
    credits = cut_lineage(refreshed_credits(responses))
    # Rows of the film that was asked for go, and the document comes in under the id it states.
    ids = [new.select(F.explode(F.array("film_id", "id")).alias("id")) for new in (details, credits)]
    films = cut_lineage(changed_wins(spark.table(DIMENSION), awards).unionAll(ids[0]).unionAll(ids[1]).distinct())
    changed = touched_buckets(films, DIMENSION)
    for new, name, upsert, own in ((details, DETAILS, upsert_details, ids[0]), (credits, CREDITS, upsert_credits, ids[1])):
        numbers = touched_buckets(own, name)
        if numbers:
            new = size_checked(gather_for(new, name), FEW)
            replace_buckets(upsert(read_buckets(spark, name, numbers), new), name, root, numbers, gathered=True)
    if changed:
        films = size_checked(films.withColumnRenamed("id", "_changed"), FEW)
        details, credits = (read_buckets(spark, name, changed).join(films, F.col("id").eqNullSafe(F.col("_changed")), "left_semi")
                            for name in (DETAILS, CREDITS))
        kept = read_buckets(spark, DIMENSION, changed).join(films, F.col("id_filme").eqNullSafe(F.col("_changed")), "left_anti")
        new = gather_for(_films(details, credits, awards), DIMENSION)
        replace_buckets(kept.unionByName(new), DIMENSION, root, changed, gathered=True)
    return sorted(changed)


def film_dimension_upkeep(spark: SparkSession, lake: str, warehouse: str | None = None) -> DataFrame:
    """Store the film model in buckets, apply the refresh to those it touches, and return the film dimension."""
    src, root = Lake(spark, lake), warehouse or warehouse_dir(spark)
    start_model(src.film_details, src.film_credits, src.award_nominations, root)
    refresh_model(spark, src.fetch_responses, src.award_nominations, root)
    return spark.table(DIMENSION)
