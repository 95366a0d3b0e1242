"""Connected components by alternating large-star and small-star rounds.

The method is from Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each node points
at a parent with a smaller id; the two operations re-link neighbourhoods to
their smallest member until every tree is a star around its component's
minimum. Rounds grow with the log of the number of nodes, not with the
diameter, which matters on long chains where label propagation would need
one round per hop.

Each step is a minimum per node (an aggregation with map-side partial
aggregation) and a join of the edges with those minimums on the node id.
Stored edges are dealt out before they are aggregated: most nodes have few
edges, so a task would otherwise hold nearly all nodes of a file split.
Every round's edges are saved as a step of a versioned table, which cuts
the lineage and lets a restarted job continue from the last round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.sources.tables import VersionedTable, new_folder, stored

EDGE_SCHEMA = "src long, dst long"
# Edges that one task aggregates together.
EDGES_PER_TASK = 200_000


def _dealt_out(e: DataFrame) -> DataFrame:
    """The stored edges ``e`` in shares of about ``EDGES_PER_TASK``, however large the files are."""
    return e.repartition(e.count() // EDGES_PER_TASK + 1, "src", "dst")


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("u"), F.col("dst").alias("v")),
                F.struct(F.col("dst").alias("u"), F.col("src").alias("v")),
            )
        )
    )


def large_star(e: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda m: m) -> DataFrame:
    """Link every larger neighbour of u to the minimum of u's closed neighbourhood.

    ``keep`` may store the minimums. Joined as a stored table, the edges of a
    node that most others point at are split over many tasks.
    """
    both = _both_ways(e)
    m = keep(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def small_star(e: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda m: m) -> DataFrame:
    """Link u and its smaller neighbours to the minimum of them; ``keep`` as in :func:`large_star`."""
    low = e.select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    ).where(F.col("u") != F.col("v"))
    m = keep(low.groupBy("u").agg(F.min("v").alias("m")))
    linked = low.join(m, "u")
    out = linked.select(F.col("v").alias("src"), F.col("m").alias("dst")).unionByName(
        m.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    )
    return out.where(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """One aggregation: no node has two parents, and no parent has a parent."""
    marks = e.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("parents"), F.lit(False).alias("is_parent")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("parents"), F.lit(True).alias("is_parent")),
            )
        )
    )
    per_node = marks.groupBy("id").agg(F.sum("parents").alias("parents"), F.bool_or("is_parent").alias("is_parent"))
    return per_node.where((F.col("parents") > 1) | ((F.col("parents") == 1) & F.col("is_parent"))).isEmpty()


def connected_components(
    pairs: DataFrame,
    store: VersionedTable | str | None = None,
    max_rounds: int = 200,
) -> DataFrame:
    """(id, component) for every user in ``pairs``; component is the least id.

    A user whose only pair is a self-pair is its own component.
    """
    spark = pairs.sparkSession
    table = store if isinstance(store, VersionedTable) else VersionedTable(spark, store or new_folder(spark, "components"))
    pinned = VersionedTable(spark, table.path + ".pairs")
    if pinned.last_step() is None:
        pinned.commit(pairs.select("src", "dst"), step=0)
    pairs = _dealt_out(pinned.read(0, EDGE_SCHEMA))
    nodes = pairs.select(F.inline(F.array(F.struct(F.col("src").alias("id")), F.struct(F.col("dst").alias("id"))))).distinct()
    last = table.last_step()
    if last is None:
        start = pairs.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where(
            F.col("src") != F.col("dst")
        ).distinct()
        table.commit(start, step=0)
        last = 0

    def keep_minimums(m: DataFrame) -> DataFrame:
        return stored(m, "component-minimums")

    step = last
    while step < max_rounds:
        e = _dealt_out(table.read(step, EDGE_SCHEMA))
        # Done when the edges form stars: each child has one parent, and no
        # parent has a parent of its own.
        if step > 0 and _is_star_forest(e):
            break
        large = stored(large_star(e, keep_minimums), "large-star")
        table.commit(small_star(_dealt_out(large), keep_minimums), step=step + 1)
        step += 1
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    stars = table.read(step, EDGE_SCHEMA)
    return (
        nodes.join(stars.select(F.col("src").alias("id"), F.col("dst").alias("parent")), "id", "left")
        .select("id", F.coalesce("parent", "id").alias("component"))
    )


def component_sizes(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """(component, users, pairs): users and pairs (self-pairs included) per component."""
    users = components.groupBy("component").agg(F.count(F.lit(1)).alias("users"))
    per_pair = pairs.select(F.col("src").alias("id")).join(components, "id").groupBy("component").agg(
        F.count(F.lit(1)).alias("pairs")
    )
    return users.join(per_pair, "component", "left").select(
        "component", F.col("users").cast("long"), F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs")
    )
