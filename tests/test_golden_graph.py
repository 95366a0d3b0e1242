"""A 19-follow graph with a diamond, a tail, one-way and repeated follows, a
self-loop and a second component, with results worked out by hand."""

from __future__ import annotations

from collections import Counter

import pytest

from amity.operators import edges, traversal
from amity.sources.sinks import edge_table

FOLLOWS = [
    (1, 2), (2, 1), (2, 3), (3, 2), (1, 6), (6, 1), (6, 3), (3, 6),  # diamond: two routes from 1 to 3
    (3, 4), (4, 3), (4, 5), (5, 4),  # tail
    (1, 7),  # one-way follow
    (8, 9), (8, 9),  # repeated one-way follow
    (10, 10),  # self-loop
    (11, 12), (12, 11), (11, 12),  # second component, with a repeat
]
MUTUAL = [(1, 2), (1, 6), (2, 3), (3, 4), (3, 6), (4, 5), (10, 10), (11, 12)]


@pytest.fixture(scope="module")
def follows(spark):
    return spark.createDataFrame(FOLLOWS, "src long, dst long")


@pytest.fixture(scope="module")
def mutual(spark):
    return spark.createDataFrame(MUTUAL, "src long, dst long")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_mutual_edges(follows):
    assert rows(edges.mutual_edges(follows)) == Counter(MUTUAL)


def test_mutual_edges_ignores_order_repeats_and_reversal(spark, follows):
    shuffled = spark.createDataFrame(list(reversed(FOLLOWS)) * 2, "src long, dst long")
    reversed_edges = follows.selectExpr("dst AS src", "src AS dst")
    assert rows(edges.mutual_edges(shuffled)) == Counter(MUTUAL)
    assert rows(edges.mutual_edges(reversed_edges)) == Counter(MUTUAL)


def test_symmetrize_doubles_rows(mutual):
    out = rows(edges.symmetrize(mutual))
    assert sum(out.values()) == 16 and out[(10, 10)] == 2


def test_edge_table_keys(mutual):
    out = edge_table(mutual).collect()
    assert len(out) == 15
    assert [r.edge_key for r in out].count("00000010_00000010") == 1


def test_repeated_pairs(follows):
    out = rows(edges.repeated_pairs(follows))
    assert sum(out.values()) == 19
    for a, b in [(1, 2), (1, 6), (2, 3), (3, 4), (3, 6), (4, 5)]:
        assert out[(a, b)] == 1 and out[(b, a)] == 1
    assert out[(8, 9)] == 1 and out[(9, 8)] == 1 and out[(10, 10)] == 1
    assert out[(11, 12)] == 2 and out[(12, 11)] == 2


def test_lookup_path_frontiers_and_reach(spark, mutual):
    g = edges.symmetrize(mutual)
    seed = spark.createDataFrame([(1,)], "id long")
    unpruned = {0: {1}, 1: {2, 6}, 2: {1, 3}, 3: {2, 4, 6}, 4: {1, 3, 5}}
    for k, want in unpruned.items():
        assert {r.id for r in traversal.walk_frontier(g, seed, k).collect()} == want
    found = {r.id: r.hop for r in traversal.reach(g, seed, 4).collect()}
    assert found == {1: 0, 2: 1, 6: 1, 3: 2, 4: 3, 5: 4}
    for k, seen in enumerate([1, 3, 4, 5, 6]):
        assert traversal.count_seen(traversal.reach(g, seed, k)).first().seen == seen


def test_closure_path(spark, mutual):
    sym = edges.symmetrize(mutual)
    for rounds, size, neighbours in [(1, 34, {2, 3, 6}), (2, 44, {2, 3, 4, 6}), (3, 52, {2, 3, 4, 5, 6})]:
        step = sym
        for _ in range(rounds):
            step = traversal.closure_step(step, 1).cache()
        assert step.count() == size
        assert {r.id for r in traversal.reach_by_closure(sym, 1, rounds).collect()} == neighbours
    assert traversal.closure_step(mutual, 1).count() == 16
    assert {r.id for r in traversal.reach_by_closure(mutual, 1, 1).collect()} == {2, 6}
    flipped = mutual.selectExpr("dst AS src", "src AS dst")
    assert traversal.closure_step(flipped, 1).count() == 18
    assert {r.id for r in traversal.reach_by_closure(flipped, 1, 1).collect()} == {2, 3, 6}


def test_seed_without_friends(spark, mutual):
    g = edges.symmetrize(mutual)
    seed = spark.createDataFrame([(99,)], "id long")
    assert [tuple(r) for r in traversal.reach(g, seed, 3).collect()] == [(99, 0)]


def test_hash_collision_pairs_are_both_kept(spark):
    # 781,11561 and 37528,48063 collide under a 32-bit string hash.
    pairs = [(781, 11561), (11561, 781), (37528, 48063), (48063, 37528)]
    out = rows(edges.mutual_edges(spark.createDataFrame(pairs, "src long, dst long")))
    assert out == Counter({(781, 11561): 1, (37528, 48063): 1})


def test_empty_input(spark):
    empty = spark.createDataFrame([], "src long, dst long")
    assert edges.mutual_edges(empty).count() == 0
