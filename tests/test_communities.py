import pytest

from amity.operators.communities import communities, modularity
from amity.plans import graph, inputs
from amity.sources.tables import VersionedTable


def as_groups(found):
    groups = {}
    for r in found.collect():
        groups.setdefault(r["community"], set()).add(r["id"])
    return groups


def test_cliques_joined_by_single_friendships(spark, tmp_path, monkeypatch):
    """A ring of cliques; a run that is stopped goes on after its last step and finds the same."""
    cliques = [range(i, i + 6) for i in range(10, 210, 10)]
    pairs = [(a, b) for c in cliques for a in c for b in c if a < b]
    pairs += [(cliques[i - 1][5], c[0]) for i, c in enumerate(cliques)]
    pairs = spark.createDataFrame([*pairs, (500, 501), (7, 7)], "src long, dst long")
    found = communities(pairs)
    groups = as_groups(found)
    assert groups[500] == {500, 501} and 7 not in groups
    assert all(community == min(members) for community, members in groups.items())
    assert all(any(set(c) <= members for members in groups.values()) for c in cliques)
    assert modularity(pairs, found) > 0.75

    commit, left = VersionedTable.commit, [9]

    def stopping(self, *args, **kwargs):
        left[0] -= 1
        if left[0] < 0:
            raise KeyboardInterrupt
        return commit(self, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "commit", stopping)
        with pytest.raises(KeyboardInterrupt):
            communities(pairs, str(tmp_path))
    before = VersionedTable(spark, f"{tmp_path}/states").log().collect()
    assert before and as_groups(communities(pairs, str(tmp_path))) == groups
    assert set(before) <= set(VersionedTable(spark, f"{tmp_path}/states").log().collect())  # no finished step was made again


def test_no_friends(spark):
    assert communities(spark.createDataFrame([(1, 1)], "src long, dst long")).count() == 0


def test_communities_of_the_follow_graph(spark, sf_dir):
    pairs = inputs.mutual_pairs(spark, sf_dir)
    found = graph.friend_communities(spark, sf_dir)
    groups = as_groups(found)
    assert sum(map(len, groups.values())) == found.select("id").distinct().count()
    assert modularity(pairs, found) >= 0.75
    component = {r["id"]: r["component"] for r in graph.connected_components(spark, sf_dir).collect()}
    assert all(len({component[i] for i in members}) == 1 for members in groups.values())
