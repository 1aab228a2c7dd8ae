"""Graph jobs against brute-force answers computed in plain Python."""

from __future__ import annotations

from collections import defaultdict, deque

from cinelake.operators.graph import bipartite_components, bipartite_hops
from cinelake.plans import network
from tests.oracle import duckdb_rows, spark_rows

EDGES = """SELECT DISTINCT id, unnest("cast")['id'] AS p FROM film_credits"""


def _edges(lake):
    return [(f, p) for f, p in duckdb_rows(lake, EDGES) if p is not None]


def _components(edges):
    films_of = defaultdict(set)
    persons_of = defaultdict(set)
    for f, p in edges:
        films_of[p].add(f)
        persons_of[f].add(p)
    comp = {}
    for start in sorted(persons_of):
        if start in comp:
            continue
        seen, queue = {start}, deque([start])
        while queue:
            f = queue.popleft()
            for p in persons_of[f]:
                for g in films_of[p]:
                    if g not in seen:
                        seen.add(g)
                        queue.append(g)
        for f in seen:
            comp[f] = min(seen)
    return comp


def _hops(edges, source):
    films_of = defaultdict(set)
    persons_of = defaultdict(set)
    for f, p in edges:
        films_of[p].add(f)
        persons_of[f].add(p)
    dist = {source: 0}
    queue = deque([source])
    while queue:
        p = queue.popleft()
        for f in films_of[p]:
            for q in persons_of[f]:
                if q not in dist:
                    dist[q] = dist[p] + 1
                    queue.append(q)
    return dist


def test_components_match_brute_force(spark, lake):
    got = dict(spark_rows(network.costar_components(spark, lake)))
    assert got == _components(_edges(lake))


def test_hops_match_brute_force(spark, lake):
    edges = _edges(lake)
    counts = defaultdict(int)
    for _, p in edges:
        counts[p] += 1
    source = min(counts, key=lambda p: (-counts[p], p))
    got = dict(spark_rows(network.degrees_from_person(spark, lake)))
    assert got == _hops(edges, source)


def test_small_graph_with_isolated_film_and_chain(spark):
    edges = spark.createDataFrame([(1, 10), (2, 10), (2, 11), (3, 11), (4, 12), (5, 13), (5, 13)],
                                  "film_id bigint, person_id bigint").distinct()
    assert dict(spark_rows(bipartite_components(edges))) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}
    assert dict(spark_rows(bipartite_hops(edges, 10))) == {10: 0, 11: 1}
