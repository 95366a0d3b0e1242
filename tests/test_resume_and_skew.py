"""Iterative jobs resume from their saved steps; operators stay exact when
one user holds a third of all edges."""

from __future__ import annotations

import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from amity.operators import edges, stats, traversal
from amity.operators.components import connected_components
from amity.plans import reach
from amity.sources.tables import VersionedTable, stored
from tests.compare import assert_same_bag


def _store(spark):
    return VersionedTable(spark, tempfile.mkdtemp(prefix="steps-"))


def test_reach_resumes_after_a_stop(spark, sf_dir):
    from amity.plans import inputs

    g = inputs.list_edges(spark, sf_dir)
    seeds = inputs.start_users(spark, sf_dir)
    store = _store(spark)
    traversal.reach(g, seeds, 1, store)
    resumed = traversal.reach(g, seeds, 4, VersionedTable(spark, store.path))
    fresh = traversal.reach(g, seeds, 4)
    assert Counter(map(tuple, resumed.collect())) == Counter(map(tuple, fresh.collect()))


def test_walk_frontier_resumes_after_a_stop(spark, sf_dir):
    from amity.plans import inputs

    g = inputs.list_edges(spark, sf_dir)
    seeds = inputs.start_users(spark, sf_dir)
    store = _store(spark)
    traversal.walk_frontier(g, seeds, 2, store)
    resumed = traversal.walk_frontier(g, seeds, 3, VersionedTable(spark, store.path))
    assert sorted(r.id for r in resumed.collect()) == sorted(r.id for r in traversal.walk_frontier(g, seeds, 3).collect())


def test_reach_count_job_resumes(spark, sf_dir, duck):
    from amity.plans import reference_sql as ref

    work = tempfile.mkdtemp(prefix="reach-job-")
    lines = f"{sf_dir}/follow_lines.parquet"
    reach.reach_count_from_user_job(spark, lines, 41, 1, work + "/a")
    again = reach.reach_count_from_user_job(spark, lines, 41, 3, work + "/a")
    assert_same_bag(again, duck, ref.REACH_COUNT_SQL)


def test_components_resume(spark, sf_dir):
    from amity.plans import inputs

    pairs = inputs.mutual_pairs(spark, sf_dir)
    store = _store(spark)
    connected_components(pairs, store, max_rounds=200)
    again = connected_components(pairs, VersionedTable(spark, store.path))
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, connected_components(pairs).collect()))


def hub_graph(spark, leaves=600):
    # Made-up graph: user 1 is mutual friends with every leaf, leaves pair up
    # in a ring, so user 1 holds about a third of all directed follows.
    rows = []
    for i in range(2, leaves + 2):
        rows += [(1, i), (i, 1)]
        j = i + 1 if i + 1 < leaves + 2 else 2
        rows += [(i, j), (j, i)]
        rows += [(i, 10_000 + i)]
    return spark.createDataFrame(rows, "src long, dst long"), leaves


def test_hot_user_mutual_and_counts(spark):
    follows, leaves = hub_graph(spark)
    mutual = edges.mutual_edges(follows)
    assert mutual.count() == 2 * leaves
    counts = {r.id: r.friends for r in stats.friend_counts(mutual).collect()}
    assert counts[1] == leaves and all(counts[i] == 3 for i in range(2, leaves + 2))


def test_hot_user_common_friends_and_suggestions(spark):
    follows, leaves = hub_graph(spark)
    mutual = edges.mutual_edges(follows)
    common = {(r.src, r.dst): r.common for r in stats.common_friends(mutual).collect()}
    assert all(common[(1, i)] == 2 for i in range(2, leaves + 2))
    assert common[(2, 3)] == 1
    # With max_degree below the hub's degree, the hub links no one.
    suggestions = stats.friend_suggestions(mutual, n=3, max_degree=10).collect()
    assert all(r.common >= 1 for r in suggestions)
    assert len({(r.id, r.suggested) for r in suggestions}) == len(suggestions)


def test_hot_user_reach(spark):
    follows, leaves = hub_graph(spark)
    g = edges.undirected_graph(edges.mutual_edges(follows))
    seeds = spark.createDataFrame([(2,)], "id long")
    assert traversal.reach(g, seeds, 2).count() == leaves + 1


def test_multi_source_reach_with_a_hub(spark):
    follows, leaves = hub_graph(spark)
    g = edges.undirected_graph(edges.mutual_edges(follows))
    seeds = spark.createDataFrame([(2, 2), (1, 1)], "seed long, hops int")
    found = {(r.seed, r.hop): r.users for r in traversal.reach_counts(g, seeds).collect()}
    assert found == {(2, 0): 1, (2, 1): 3, (2, 2): leaves - 3, (1, 0): 1, (1, 1): leaves}


def test_many_sources_are_counted_like_each_alone(spark, tmp_path):
    """200 sources fill several bitmaps; a stopped search goes on where it was."""
    ring = [(i, (i + step) % 300) for i in range(300) for step in (1, 7)]
    g = spark.createDataFrame(ring, "src long, dst long")
    seeds = spark.createDataFrame([(i, i % 5) for i in range(200)] + [(1000, 3), (0, 2)], "seed long, hops int")
    wanted = {(1000, 0): 1}
    for seed in range(200):
        near, seen = {seed}, {seed}
        for hop in range(max(seed % 5, 2 * (seed == 0)) + 1):
            wanted[seed, hop] = len(near)
            near = {(i + step) % 300 for i in near for step in (1, 7)} - seen
            seen |= near
    traversal.reach_counts(g, seeds, str(tmp_path / "a"))
    shutil.copytree(tmp_path / "a.limits", tmp_path / "b.limits")
    for step in (0, 1):
        (folder,) = (tmp_path / "a").glob(f"v{step:08d}-*")
        shutil.copytree(folder, tmp_path / "b" / folder.name)
    for name in ("a", "b"):
        found = traversal.reach_counts(g, seeds, str(tmp_path / name)).collect()
        assert {(r.seed, r.hop): r.users for r in found} == wanted


def test_sources_of_one_depth_share_rows(spark, tmp_path):
    """1,200 leaves search through their hub, which gets one row for every 512 of them."""
    leaves = range(1, 1201)
    g = edges.undirected_graph(spark.createDataFrame([(0, i) for i in leaves], "src long, dst long"))
    found = traversal.reach_counts(g, spark.createDataFrame([(i, 2) for i in leaves], "seed long, hops int"), str(tmp_path / "a"))
    assert {tuple(r) for r in found.collect()} == {(i, hop, users) for i in leaves for hop, users in ((0, 1), (1, 1), (2, 1199))}
    assert VersionedTable(spark, str(tmp_path / "a")).read(1).count() == 3


def test_distance_from_both_ends(spark, tmp_path):
    """Two hubs with 300 leaves each, seven steps apart: neither end's search takes in both."""
    path = [(i, i + 1) for i in range(7)]
    leaves = [(hub, 1000 * (hub + 1) + i) for hub in (1, 6) for i in range(300)]
    g = edges.undirected_graph(spark.createDataFrame(path + leaves, "src long, dst long"))
    assert traversal.distance(g, 0, 7, 7, str(tmp_path / "a")) == 7
    assert traversal.distance(g, 7, 0, 6) is None
    assert traversal.distance(g, 1000 * 2, 1000 * 7 + 1, 9) == 7
    assert traversal.distance(g, 0, 99, 9) is None
    for end in ("start", "goal"):
        assert VersionedTable(spark, str(tmp_path / f"a.{end}")).read_all("id long").count() < 310
    one_way = spark.createDataFrame(path, "src long, dst long")
    assert traversal.distance(one_way, 0, 3, 5) == 3 and traversal.distance(one_way, 3, 0, 5) is None


def test_components_of_a_star_and_a_wheel(spark):
    follows, leaves = hub_graph(spark)
    wheel = edges.mutual_edges(follows)
    star = wheel.where("src = 1")
    for pairs in (wheel, star):
        assert {(r.id, r.component) for r in connected_components(pairs).collect()} == {(i, 1) for i in range(1, leaves + 2)}


def test_new_requests_are_answered_on_a_rerun(spark, small_dir, tmp_path):
    """The same answers whether requests come at once or in two runs, also after a stop between."""
    requests = spark.read.parquet(f"{small_dir}/reach_requests.parquet")
    ids = sorted(r.request_id for r in requests.select("request_id").collect())
    folder, work = str(tmp_path / "in"), str(tmp_path / "work")
    (tmp_path / "in").mkdir()
    shutil.copyfile(f"{small_dir}/follow_lines.parquet", f"{folder}/follow_lines.parquet")
    wanted = {tuple(r) for r in reach.multi_source_reach(spark, small_dir).collect()}
    requests.where(F.col("request_id") <= ids[len(ids) // 2]).write.parquet(f"{folder}/reach_requests.parquet")
    reach.multi_source_reach_job(spark, folder, work).collect()
    requests.where(F.col("request_id") > ids[len(ids) // 2]).write.mode("append").parquet(f"{folder}/reach_requests.parquet")
    assert {tuple(r) for r in reach.multi_source_reach_job(spark, folder, work).collect()} == wanted
    assert {tuple(r) for r in reach.multi_source_reach_job(spark, folder, work).collect()} == wanted


def test_more_closure_rounds_in_the_same_folder(spark, small_dir, tmp_path):
    lines = f"{small_dir}/follow_lines.parquet"
    reach.reach_by_closure_chain_job(spark, lines, 41, 0, str(tmp_path / "a"))
    more = reach.reach_by_closure_chain_job(spark, lines, 41, 2, str(tmp_path / "a"))
    fresh = reach.reach_by_closure_chain_job(spark, lines, 41, 2, str(tmp_path / "b"))
    assert sorted(more.collect()) == sorted(fresh.collect())


def test_a_half_written_hop_is_written_anew(spark, small_dir, tmp_path):
    out, seen = str(tmp_path / "next"), str(tmp_path / "seen")
    (tmp_path / "next" / "v00000000-0badc0de").mkdir(parents=True)
    args = (spark, f"{small_dir}/friend_lists.parquet", f"{small_dir}/start_lines.parquet", out, seen)
    first = sorted(reach.expand_one_hop_job(*args).collect())
    visited = sorted(VersionedTable(spark, seen).read().collect())
    assert first == sorted(reach.expand_one_hop(spark, small_dir).collect())
    assert first == sorted(reach.expand_one_hop_job(*args).collect())
    assert visited == sorted(VersionedTable(spark, seen).read().collect())


def test_a_work_folder_refuses_another_question(spark, small_dir, tmp_path):
    lines = f"{small_dir}/follow_lines.parquet"
    reach.reach_count_from_user_job(spark, lines, 41, 1, str(tmp_path / "a"))
    with pytest.raises(ValueError, match="another job"):
        reach.reach_count_from_user_job(spark, lines, 42, 1, str(tmp_path / "a"))
