"""Co-cast network reports: film components and distances between persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.graph import bipartite_components, bipartite_hops, cast_edges
from cinelake.sources.lake import Lake


def costar_components(spark: SparkSession, lake: str) -> DataFrame:
    """Films grouped into components linked by shared cast members.

    ``component_id`` is the smallest film id of the component; a film whose
    cast shares nobody is its own component.
    """
    return bipartite_components(cast_edges(Lake(spark, lake).film_credits))


def most_cast_person(edges: DataFrame) -> int | None:
    """The person in the most films' casts, ties to the smaller id."""
    top = (
        edges.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("person_id").asc())
        .limit(1)
        .collect()
    )
    return top[0]["person_id"] if top else None


def degrees_from_person(spark: SparkSession, lake: str, source: int | None = None) -> DataFrame:
    """Co-cast distance of every reachable person from ``source``.

    By default the source is the person appearing in the most films.
    """
    edges = cast_edges(Lake(spark, lake).film_credits)
    if source is None:
        source = most_cast_person(edges)
    if source is None:
        return spark.createDataFrame([], "person_id bigint, hops int")
    return bipartite_hops(edges, source)
