"""Graph algorithms without a closed form in SQL: checked against brute
force, exact counts or their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from amity.plans import events, graph, inputs, reach, reference_sql as ref, samples, sketches
from amity.sources.lines import read_table
from tests.compare import assert_same_bag, duck_bag


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_match_union_find(spark, sf_dir):
    pairs = [(r.src, r.dst) for r in inputs.mutual_pairs(spark, sf_dir).collect()]
    want = union_find(pairs)
    roots = {}
    for x, r in want.items():
        roots[r] = min(roots.get(r, x), x)
    expected = {x: roots[r] for x, r in want.items()}
    got = {r.id: r.component for r in graph.connected_components(spark, sf_dir).collect()}
    assert got == expected
    sizes = graph.component_sizes(spark, sf_dir).collect()
    assert sum(r.users for r in sizes) == len(got)
    assert sum(r.pairs for r in sizes) == len(pairs)


def test_components_on_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 400)] + [(1000, 1000)], "src long, dst long")
    from amity.operators.components import connected_components

    got = {r.id: r.component for r in connected_components(chain).collect()}
    assert got == {**{i: 1 for i in range(1, 401)}, 1000: 1000}


def test_friend_suggestions(spark, sf_dir, duck):
    assert_same_bag(graph.friend_suggestions(spark, sf_dir), duck, ref.FRIEND_SUGGESTIONS_SQL)


def test_trial_reach_from_picks(spark, sf_dir, duck):
    assert_same_bag(samples.trial_reach_from_picks(spark, sf_dir), duck, ref.TRIAL_REACH_SQL)


def test_approx_reach_count_within_five_percent(spark, sf_dir, duck):
    exact = duck.execute(ref.REACH_COUNT_SQL).fetchall()[0][0]
    got = sketches.approx_reach_count(spark, sf_dir).first().reached
    assert abs(got - exact) <= 0.05 * exact
    assert sketches.approx_reach_count(spark, sf_dir, hops=0).first().reached == 1.0
    values = [sketches.approx_reach_count(spark, sf_dir, hops=k).first().reached for k in range(0, 5)]
    assert values == sorted(values)


def test_approx_reach_all_users_within_ten_percent(spark, sf_dir, duck):
    exact = {row[0]: row[1] for row in duck.execute(ref.TWO_HOP_REACH_SQL).fetchall()}
    got = {r.id: r.reached for r in sketches.approx_reach_all_users(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    worst = max(abs(got[k] - exact[k]) / exact[k] for k in exact)
    assert worst <= 0.10


def test_approx_distinct_followers_within_five_percent(spark, sf_dir, duck):
    exact = {
        row[0]: row[1]
        for row in duck.execute(
            f"WITH {ref.EVENTS} SELECT dst_user, count(DISTINCT src_user) FROM clean WHERE action = 'follow' GROUP BY 1"
        ).fetchall()
    }
    got = {r.dst_user: r.followers for r in events.approx_distinct_followers(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    assert max(abs(got[k] - exact[k]) / exact[k] for k in exact) <= 0.05


def test_percentiles_obey_the_rank_rule(spark, sf_dir):
    counts = sorted(r.friends for r in graph.friend_counts(spark, sf_dir).collect())
    n = len(counts)
    for row in graph.approx_friend_count_percentiles(spark, sf_dir).collect():
        lo = sum(1 for c in counts if c < row.value) + 1
        hi = sum(1 for c in counts if c <= row.value)
        target = math.ceil(row.q * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
        assert row.max == counts[-1]


def test_sample_lines_bounds_and_repeatability(spark, sf_dir):
    total = read_table(spark, sf_dir, "follow_lines").count()
    for p in (0.1, 10.0, 50.0):
        got = samples.sample_lines(spark, sf_dir, percentage=p, seed=7)
        n = got.count()
        f = p / 100
        assert abs(n - total * f) <= 5 * math.sqrt(total * f * (1 - f)) + 1
    again = samples.sample_lines(spark, sf_dir, percentage=10.0, seed=7)
    first = samples.sample_lines(spark, sf_dir, percentage=10.0, seed=7)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, first.collect()))
    everything = samples.sample_lines(spark, sf_dir, percentage=100.0)
    assert everything.count() == total
    assert samples.sample_lines(spark, sf_dir, percentage=0.0).count() == 0
    with pytest.raises(ValueError):
        samples.sample_lines(spark, sf_dir, percentage=101)


def test_sample_is_a_sub_bag(spark, sf_dir):
    lines = Counter(map(tuple, read_table(spark, sf_dir, "follow_lines").collect()))
    got = Counter(map(tuple, samples.sample_lines(spark, sf_dir, percentage=30.0).collect()))
    assert not (got - lines)


def test_keyed_sample_only_grows_with_percentage(spark, sf_dir):
    small = Counter(map(tuple, samples.sample_follows_keyed(spark, sf_dir, percentage=5.0).collect()))
    large = Counter(map(tuple, samples.sample_follows_keyed(spark, sf_dir, percentage=20.0).collect()))
    assert not (small - large)


def test_keyed_sample_ignores_partitioning(spark, sf_dir):
    from amity.operators.sampling import sample_keyed
    from amity.plans.inputs import parsed_follows

    rows = parsed_follows(spark, sf_dir).rows
    a = Counter(map(tuple, sample_keyed(rows, 10.0, 42).select("src", "dst").collect()))
    b = Counter(map(tuple, sample_keyed(rows.repartition(3), 10.0, 42).select("src", "dst").collect()))
    assert a == b


def test_pick_random_with_few_rows(spark):
    from amity.operators.sampling import pick_random

    rows = spark.createDataFrame([("f", 1, 10, 11), ("f", 2, 12, 13)], "source_file string, line_no long, src long, dst long")
    assert sorted(r.id for r in pick_random(rows, 5, 42).collect()) == [10, 12]


def test_distance_is_symmetric(spark, sf_dir):
    ab = reach.distance_between(spark, sf_dir, a=41, b=12).first().hops
    ba = reach.distance_between(spark, sf_dir, a=12, b=41).first().hops
    assert ab == ba
    assert reach.distance_between(spark, sf_dir, a=41, b=41).first().hops == 0
