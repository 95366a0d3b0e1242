"""Approximate reach with mergeable HyperLogLog sketches.

Spark's ``hll_sketch_agg`` builds a DataSketches HLL sketch per group, and
``hll_union_agg`` merges sketches with map-side partial aggregation, so a
union over millions of sketches never meets on one task. With 2^lg_k
registers the relative standard error is about 1.04 / sqrt(2^lg_k); small
sets are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.traversal import expand_frontier, pinned_edges
from amity.sources.tables import VersionedTable, new_folder

SKETCH_SCHEMA = "id long, sketch binary"


def _table(spark, store, name):
    if isinstance(store, VersionedTable):
        return store
    return VersionedTable(spark, store or new_folder(spark, name))


def approx_reach(edges: DataFrame, source: int, hops: int, lg_k: int = 14, store=None) -> float:
    """Estimated number of users within ``hops`` steps of ``source``, itself included.

    Walks the unpruned frontiers F0..Fk (every user at distance d is in Fd)
    and merges one sketch per frontier, so no visited set is kept or
    shuffled. Each frontier is saved as a step. The estimate never falls as
    ``hops`` grows, because a union of sketches only raises registers.
    """
    if hops < 0:
        raise ValueError("hops must be >= 0")
    if hops == 0:
        return 1.0
    spark = edges.sparkSession
    frontiers = _table(spark, store, "approx-reach")
    if frontiers.last_step() is None:
        frontiers.commit(spark.createDataFrame([(int(source),)], "id long"), step=0)
    e = pinned_edges(edges, frontiers)
    for hop in range(frontiers.last_step() + 1, hops + 1):
        frontiers.commit(expand_frontier(e, frontiers.read(hop - 1, "id long")), step=hop)
    walked = frontiers.read_all("id long", upto=hops)
    per_hop = walked.groupBy("step").agg(F.hll_sketch_agg("id", lg_k).alias("sketch"))
    return float(per_hop.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0])


def approx_reach_all(edges: DataFrame, nodes: DataFrame, hops: int = 2, lg_k: int = 12, store=None) -> DataFrame:
    """(id, reached): estimated users within ``hops`` of every node at once.

    The neighbourhood function of Boldi, Rosa and Vigna (HyperANF, WWW 2011):
    a node's sketch after h rounds is the union of its own and its
    neighbours' sketches after h - 1 rounds. Each round is one join of the
    edges with the sketches and one merge per node; its sketches are saved
    as a step, so a restart continues from the last round.
    """
    spark = edges.sparkSession
    rounds = _table(spark, store, "approx-reach-all")
    if rounds.last_step() is None:
        rounds.commit(nodes.select("id").distinct().groupBy("id").agg(F.hll_sketch_agg("id", lg_k).alias("sketch")), step=0)
    e = pinned_edges(edges, rounds).select(F.col("src").alias("id"), F.col("dst").alias("u"))
    for h in range(rounds.last_step() + 1, hops + 1):
        prev = rounds.read(h - 1, SKETCH_SCHEMA)
        from_neighbours = e.join(prev.select(F.col("id").alias("u"), "sketch"), "u").select("id", "sketch")
        merged = prev.unionByName(from_neighbours).groupBy("id").agg(F.hll_union_agg("sketch").alias("sketch"))
        rounds.commit(merged, step=h)
    final = rounds.read(hops, SKETCH_SCHEMA)
    return final.select("id", F.hll_sketch_estimate("sketch").cast("double").alias("reached"))
