"""Communities of a friendship graph by modularity (the Louvain method), in Spark jobs.

Each level starts with every node as a community of its own. In a round, nodes
move to the neighbouring community that raises modularity most. All moves of a
round are chosen from the same state, so only a random half of the nodes may
move at once; otherwise neighbours would keep swapping places. After each half
had its turn, communities become the nodes of the next, smaller level.

Every round and every level is a step of a stored table, where a restart goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.sources.tables import VersionedTable, new_folder, stored

EDGES = "src long, dst long, weight long"
NODES = "id long, strength long, community long"
MEMBERS = "id long, node long"


def best_moves(edges: DataFrame, nodes: DataFrame, total: int, draw: int, half: int) -> DataFrame:
    """(id, target) of the nodes in one ``half`` (0 or 1) that gain by moving, and where to.

    ``draw`` seeds the split into halves.

    ``total`` is the weight of all edges, both ways. Moving a node of
    strength k into community C raises modularity by what its edges to C
    weigh, less k * strength(C) / total.
    """
    sizes = stored(nodes.groupBy("community").agg(F.sum("strength").alias("size")), "community-sizes")
    placed = nodes.join(sizes, "community")
    movers = placed.where(F.xxhash64("id", F.lit(draw)).bitwiseAND(F.lit(1)) == half)
    own = movers.select(F.col("id").alias("src"), "strength", F.col("community").alias("home"), F.col("size").alias("home_size"))
    theirs = placed.select(F.col("id").alias("dst"), F.col("community").alias("target"), "size")
    # The state of both ends goes with the edge, so a popular user's edges never have to meet in one task.
    links = edges.join(own, "src").join(theirs, "dst").groupBy("src", "target", "size", "strength", "home", "home_size").agg(F.sum("weight").alias("weight"))
    at_home = F.col("target") == F.col("home")
    others = F.col("size") - F.when(at_home, F.col("strength")).otherwise(0)
    gain = F.col("weight") - F.col("strength") * others / F.lit(float(total))
    alone = -F.col("strength") * (F.col("home_size") - F.col("strength")) / F.lit(float(total))
    chosen = (
        links.select("src", "target", at_home.alias("at_home"), gain.alias("gain"), alone.alias("alone"))
        .groupBy("src")
        .agg(
            F.max(F.when(~F.col("at_home"), F.struct("gain", (-F.col("target")).alias("target")))).alias("best"),
            F.coalesce(F.max(F.when(F.col("at_home"), F.col("gain"))), F.max("alone")).alias("stay"),
        )
    )
    return chosen.where(F.col("best.gain") > F.col("stay") + 1e-9).select(F.col("src").alias("id"), (-F.col("best.target")).alias("target"))


def _after_moves(edges: DataFrame, nodes: DataFrame, total: int, draw: int, half: int) -> DataFrame:
    moved = nodes.join(best_moves(edges, nodes, total, draw, half), "id", "left")
    return moved.select("id", "strength", F.coalesce("target", "community").alias("community"))


def communities(pairs: DataFrame, store: str | None = None, turns: int = 2, max_levels: int = 30) -> DataFrame:
    """(id, community) of every user with a friend in ``pairs`` (src, dst); community is its least user id.

    Each pair is given once; self-pairs count for nothing. Users that no path
    joins never share a community. Levels end when one leaves nearly as many
    communities as it had nodes. Then each user gets ``turns`` further chances to
    move. The same pairs and ``turns`` give the same communities.
    """
    spark = pairs.sparkSession
    root = store or new_folder(spark, "communities")
    graphs, states, members = (VersionedTable(spark, f"{root}/{t}") for t in ("graphs", "states", "members"))
    if graphs.last_step() is None:
        link = F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
        graphs.commit(pairs.where("src <> dst").select(F.inline(F.array(*link))).withColumn("weight", F.lit(1).cast("long")), step=0)
    if states.last_step() is None:
        strength = graphs.read(0, EDGES).groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("strength"))
        states.commit(strength.select("id", "strength", F.col("id").alias("community")), step=0)
    if members.last_step() is None:
        members.commit(states.read(0, NODES).select("id", F.col("id").alias("node")), step=0)
    rounds = 2  # one turn for each half
    total = states.read(0, NODES).agg(F.sum("strength")).first()[0] or 0
    for level in range(max_levels):
        first = level * (rounds + 1)
        edges = graphs.read(level, EDGES)
        for step in range(first + 1, first + rounds + 1):
            if step in states.steps():
                continue
            states.commit(_after_moves(edges, states.read(step - 1, NODES), total, level, step % 2), step=step)
        placed = states.read(first + rounds, NODES)
        if level + 1 not in members.steps():
            joined = members.read(level, MEMBERS).join(placed.select(F.col("id").alias("node"), "community"), "node")
            members.commit(joined.select("id", F.col("community").alias("node")), step=level + 1)
        if level + 1 not in graphs.steps():
            ends = placed.select("id", "community")
            between = (
                edges.join(ends.select(F.col("id").alias("src"), F.col("community").alias("a")), "src")
                .join(ends.select(F.col("id").alias("dst"), F.col("community").alias("b")), "dst")
                .where("a <> b")
            )
            graphs.commit(between.groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("weight").alias("weight")), step=level + 1)
        if first + rounds + 1 not in states.steps():
            merged = placed.groupBy(F.col("community").alias("id")).agg(F.sum("strength").alias("strength"))
            states.commit(merged.select("id", "strength", F.col("id").alias("community")), step=first + rounds + 1)
        if states.read(first + rounds + 1, NODES).count() >= 0.98 * placed.count():
            break
    # Users that joined a community early may by now fit better into another one.
    polished = VersionedTable(spark, f"{root}/polished")
    edges, start = graphs.read(0, EDGES), states.read(0, NODES)
    if polished.last_step() is None:
        polished.commit(start.drop("community").join(members.read(schema=MEMBERS), "id").select("id", "strength", F.col("node").alias("community")), step=0)
    for step in range(polished.last_step() + 1, 2 * turns + 1):
        polished.commit(_after_moves(edges, polished.read(step - 1, NODES), total, -step // 2, step % 2), step=step)
    found = polished.read(schema=NODES).select("id", F.col("community").alias("node"))
    names = stored(found.groupBy("node").agg(F.min("id").alias("community")), "community-names")
    return found.join(names, "node").select("id", "community")


def modularity(pairs: DataFrame, found: DataFrame) -> float:
    """How much denser the friendships (src, dst) are inside the communities (id, community) than by chance."""
    ends = found.select("id", "community")
    inside = (
        pairs.where("src <> dst")
        .join(ends.select(F.col("id").alias("src"), F.col("community").alias("a")), "src")
        .join(ends.select(F.col("id").alias("dst"), F.col("community").alias("b")), "dst")
        .select(F.explode(F.array("a", "b")).alias("community"), (F.col("a") == F.col("b")).alias("inside"))
    )
    per_community = inside.groupBy("community").agg(F.count(F.lit(1)).alias("d"), (F.count_if("inside") / 2).alias("e"))
    d, e, squares = per_community.agg(F.sum("d"), F.sum("e"), F.sum(F.col("d").cast("double") ** 2)).first()
    return e / (d / 2) - squares / d**2
