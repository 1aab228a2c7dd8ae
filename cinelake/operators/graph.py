"""Graph operators over the film-person (cast) bipartite graph.

Co-cast relations are never expanded into person pairs: two films share a
person exactly when they are two hops apart in the bipartite graph, so
components and hop distances are computed by alternating joins between
films and persons.  Each round is one distributed job; the driver only
counts how many labels changed.  State is checkpointed every round, so a
lost executor recomputes one round, not the whole history.  The edge list
is materialised once, so rounds do not re-read and re-explode the credits.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import cut_lineage


def cast_edges(credits: DataFrame) -> DataFrame:
    """Distinct (film_id, person_id) for every cast element with a person id."""
    return (
        credits.select(F.col("id").alias("film_id"), F.explode("cast.id").alias("person_id"))
        .where(F.col("person_id").isNotNull())
        .distinct()
    )


def bipartite_components(edges: DataFrame, left: str = "film_id", right: str = "person_id") -> DataFrame:
    """Connected components of the left vertices: (left, component_id).

    ``component_id`` is the smallest left id in the component.  Labels flow
    left -> right -> left, each step a join plus a min-aggregation with
    map-side partial aggregation; a person in a third of all films is one
    skewed join key, which adaptive execution splits.
    """
    edges = cut_lineage(edges)
    labels = cut_lineage(edges.select(left).distinct().withColumn("label", F.col(left)))
    while True:
        right_labels = edges.join(labels, on=left).groupBy(right).agg(F.min("label").alias("label"))
        proposed = edges.join(right_labels, on=right).groupBy(left).agg(F.min("label").alias("proposed"))
        stepped = labels.join(proposed, on=left, how="left").select(
            left, F.col("label").alias("old"), F.least("label", F.coalesce("proposed", "label")).alias("label")
        )
        # Pointer jumping: a film also takes its label's label, which lies in
        # the same component, so chains of labels shorten by half per round.
        jumps = stepped.select(F.col(left).alias("label"), F.col("label").alias("jump"))
        updated = stepped.join(jumps, on="label", how="left").select(
            left,
            F.least("label", F.coalesce("jump", "label")).alias("label"),
            (F.least("label", F.coalesce("jump", "label")) < F.col("old")).alias("changed"),
        )
        updated = cut_lineage(updated)
        if updated.where("changed").limit(1).count() == 0:
            return updated.select(left, F.col("label").alias("component_id"))
        labels = updated.select(left, "label")


def bipartite_hops(edges: DataFrame, source, left: str = "film_id", right: str = "person_id") -> DataFrame:
    """Shortest co-membership distance of every right vertex from ``source``.

    One hop is right -> left -> right (two persons in one film's cast).
    Breadth-first: each round expands only the newest frontier and removes
    vertices already reached with anti joins.
    """
    spark = edges.sparkSession
    edges = cut_lineage(edges)
    visited = cut_lineage(spark.createDataFrame([(source, 0)], f"{right} bigint, hops int"))
    seen_left = cut_lineage(spark.createDataFrame([], f"{left} bigint"))
    frontier = visited
    for hop in itertools.count(1):
        reached_left = (
            frontier.select(right).join(edges, on=right).select(left).distinct()
            .join(seen_left, on=left, how="left_anti")
        )
        reached_left = cut_lineage(reached_left)
        seen_left = cut_lineage(seen_left.unionByName(reached_left))
        new = (
            reached_left.join(edges, on=left).select(right).distinct()
            .join(visited.select(right), on=right, how="left_anti")
            .withColumn("hops", F.lit(hop))
        )
        new = cut_lineage(new)
        if new.limit(1).count() == 0:
            return visited
        visited = cut_lineage(visited.unionByName(new))
        frontier = new
