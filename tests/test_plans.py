"""Physical plans: shuffles, top-k, column pruning and no Python in batch queries."""

from __future__ import annotations

import re

import pytest

from amity.operators import components, edges, sampling, stats
from amity.plans import graph, inputs, reach


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mutual_edges_is_one_shuffle_reading_only_the_line(spark, sf_dir):
    plan = plan_of(inputs.mutual_pairs(spark, sf_dir))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "ReadSchema: struct<value:string>" in plan
    assert "partial_max" in plan


def test_pick_random_is_a_distributed_top_k(spark, sf_dir):
    plan = plan_of(sampling.pick_random(inputs.parsed_follows(spark, sf_dir).rows, 5, 42))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_top_friend_counts_is_a_top_k(spark, sf_dir):
    assert "TakeOrderedAndProject" in plan_of(graph.top_friend_counts(spark, sf_dir))


@pytest.mark.parametrize(
    "query",
    [
        graph.canonical_pairs,
        graph.one_way_follows,
        graph.follower_counts,
        graph.common_friends,
        graph.friend_suggestions,
        graph.reciprocity_summary,
        graph.asymmetric_friend_entries,
        reach.unseen_ids,
    ],
)
def test_batch_queries_stay_in_the_jvm(spark, sf_dir, query):
    plan = plan_of(query(spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_neighbors_filter_runs_before_the_shuffle(spark, sf_dir):
    plan = plan_of(edges.neighbors(inputs.pairs(spark, sf_dir), 12))
    exchange_at = plan.index("Exchange")
    assert "Filter" in plan[exchange_at:] or "DataFilters" in plan[exchange_at:]


@pytest.mark.parametrize(
    "aggregated",
    [
        edges.mutual_edges,
        edges.repeated_pairs,
        lambda follows: sampling.number_copies(follows, ["src", "dst"]),
        lambda follows: sampling.sample_keyed(follows, identity=["src", "dst"]),
    ],
)
def test_follows_are_dealt_out_before_they_are_aggregated(spark, sf_dir, aggregated):
    plan = plan_of(aggregated(inputs.follows(spark, sf_dir)))
    assert plan.rindex("Exchange hashpartitioning") > plan.rindex("HashAggregate")


def test_reciprocity_deals_lines_out_before_it_aggregates_them(spark, sf_dir):
    plan = plan_of(graph.reciprocity_summary(spark, sf_dir))
    assert plan.rindex("Exchange hashpartitioning") > plan.rindex("HashAggregate")


def test_component_edges_are_dealt_out_before_they_are_aggregated(spark, monkeypatch):
    plans, store = [], components.stored

    def recorded(df, name):
        if name == "component-minimums":
            plans.append(plan_of(df))
        return store(df, name)

    monkeypatch.setattr(components, "stored", recorded)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 1, raising=False)
    components.connected_components(spark.createDataFrame([(1, 2), (2, 3), (3, 4)], "src long, dst long"))
    assert plans
    assert all(p.rindex("Exchange hashpartitioning") > p.rindex("HashAggregate") for p in plans)


def test_suggestion_tasks_follow_the_number_of_paths(spark, monkeypatch):
    monkeypatch.setattr(stats, "PATHS_PER_TASK", 10, raising=False)
    star = spark.range(2, 62).selectExpr("1L AS src", "id AS dst")
    plan = plan_of(stats.friend_suggestions(star))
    assert re.search(rf"hashpartitioning\(w#\d+L?, {60 * 59 // 10}\)", plan)
