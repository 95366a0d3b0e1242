"""Traversals over an edge list: frontiers, visited sets and reach.

Every loop runs on the driver but keeps ids on the executors: each hop is
one distributed join of the frontier with the edges, and its result is
written as a new step of a :class:`~amity.sources.tables.VersionedTable`.
Reading a step back cuts the lineage, so the plan does not grow with the
number of hops, and a restarted job continues from the last step in the
log. Only the new ids of a hop are written, so a hop costs output in
proportion to what it discovers.

Joins are plain equi-joins on the user id. Spark picks a broadcast join
while the frontier's measured size is small and a shuffle join once it is
not; adaptive execution splits the partitions of very popular users.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amity.operators.edges import symmetrize
from amity.sources.tables import VersionedTable, new_folder

ID_SCHEMA = "id long"
# Sources that share one bitmap, which is kept in columns of 64 bits.
BLOCK = 512
# Sources that are numbered together, in one task.
BUCKET = 100_000


def init_seen(seeds: DataFrame) -> DataFrame:
    """A fresh visited set holding exactly the seeds (id)."""
    return seeds.select("id").distinct()


def expand_frontier(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """One hop: the distinct users listed by any frontier user (id).

    Visited users are not removed, so the next frontier can hold users seen
    before, even frontier users themselves.
    """
    return frontier_edges(edges, frontier).select(F.col("dst").alias("id")).distinct()


def unseen(ids: DataFrame, seen: DataFrame) -> DataFrame:
    """Ids not in the visited set."""
    return ids.select("id").distinct().join(seen.select("id"), "id", "left_anti")


def merge_seen(seen: DataFrame, ids: DataFrame) -> DataFrame:
    """Idempotent set union of new ids into the visited set."""
    return seen.select("id").unionByName(ids.select("id")).distinct()


def count_seen(seen: DataFrame) -> DataFrame:
    """One row: the number of distinct visited ids (seen)."""
    return seen.agg(F.count_distinct("id").alias("seen"))


def _store(spark: SparkSession, store: VersionedTable | str | None, name: str) -> VersionedTable:
    if isinstance(store, VersionedTable):
        return store
    return VersionedTable(spark, store or new_folder(spark, name))


def _is_empty(df: DataFrame | None) -> bool:
    return df is None or df.isEmpty()


def pinned_edges(edges: DataFrame, table: VersionedTable) -> DataFrame:
    """The edges written once next to ``table`` and read back.

    Every hop joins with the edges; written once, they are scanned from
    storage instead of being recomputed from their sources at each hop, and
    a resumed run reuses them.
    """
    store = VersionedTable(table.spark, table.path + ".edges")
    if store.last_step() is None:
        store.commit(edges.select("src", "dst"), step=0)
    return store.read(0, "src long, dst long")


def frontier_edges(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Edges (src, dst) leaving any frontier user.

    The frontier joins as it is stored, repeats and all: an aggregation on
    the join key right before the join would keep adaptive execution from
    splitting the edges of a very popular user.
    """
    return edges.select("src", "dst").join(frontier.select(F.col("id").alias("src")), "src", "left_semi")


def newly_found(edges: DataFrame, table: VersionedTable, hop: int) -> DataFrame:
    """Users (id) one step from those of the hop before, and not in ``table`` yet."""
    visited = table.read_all(ID_SCHEMA, upto=hop - 1).select("id")
    reached = frontier_edges(edges, table.read(hop - 1, ID_SCHEMA)).select(F.col("dst").alias("id"))
    return reached.distinct().join(visited, "id", "left_anti")


def reach(
    edges: DataFrame,
    seeds: DataFrame,
    hops: int,
    store: VersionedTable | str | None = None,
    edges_are_stored: bool = False,
) -> DataFrame:
    """Everyone within ``hops`` steps of any seed, seeds included: (id, hop).

    ``hop`` is the least number of steps from any seed. Steps follow edge
    direction (src to dst); pass both orientations for undirected reach.
    Each hop's new ids are saved as step ``hop`` of ``store``; the loop stops
    early once a hop adds nobody, and a rerun with the same store resumes
    after the last saved hop. With ``edges_are_stored`` the edges come
    straight from a stored table and are not written again.
    """
    if hops < 0:
        raise ValueError("hops must be >= 0")
    spark = edges.sparkSession
    table = _store(spark, store, "reach")
    last = table.last_step()
    if last is None:
        table.commit(seeds.select(F.col("id").cast("long")).where(F.col("id").isNotNull()).distinct(), step=0)
        last = 0
    e = edges if edges_are_stored else pinned_edges(edges, table)
    for hop in range(last + 1, hops + 1):
        if _is_empty(table.read(hop - 1, ID_SCHEMA)):
            break
        table.commit(newly_found(e, table, hop), step=hop)
    return table.read_all(ID_SCHEMA, upto=hops).select("id", F.col("step").cast("int").alias("hop"))


def walk_frontier(
    edges: DataFrame,
    seeds: DataFrame,
    hops: int,
    store: VersionedTable | str | None = None,
    as_text: bool = False,
) -> DataFrame:
    """The unpruned frontier after ``hops`` steps: ends of walks of exactly k steps.

    Each hop's frontier is saved as a step of ``store`` (as one id per text
    line with ``as_text``, the form a frontier file has); a rerun resumes
    from the last saved frontier. Once a frontier is empty every later one
    is.
    """
    if hops < 0:
        raise ValueError("hops must be >= 0")
    spark = edges.sparkSession
    table = _store(spark, store, "frontier")

    def save(df: DataFrame, step: int) -> None:
        if as_text:
            table.commit(df.select(F.col("id").cast("string").alias("value")), step=step, fmt="text")
        else:
            table.commit(df, step=step)

    def load(step: int) -> DataFrame:
        if not as_text:
            return table.read(step, ID_SCHEMA)
        return spark.read.text(table.folder(step)).select(F.col("value").cast("long").alias("id"))

    last = table.last_step()
    if last is None:
        save(seeds.select(F.col("id").cast("long")).where(F.col("id").isNotNull()).distinct(), 0)
        last = 0
    e = pinned_edges(edges, table)
    for hop in range(last + 1, hops + 1):
        save(frontier_edges(e, load(hop - 1)).select(F.col("dst").alias("id")).distinct(), hop)
    return load(min(hops, table.last_step()))


def _numbered(seeds: DataFrame) -> DataFrame:
    """(seed, depth, block, bit): each distinct seed's deepest hop and its place in a bitmap.

    Seeds of one depth fill blocks of ``BLOCK``. They are numbered in hash
    buckets, so that no task has to number them all.
    """
    per_seed = seeds.where("seed IS NOT NULL").groupBy(F.col("seed").cast("long").alias("seed")).agg(F.max("hops").cast("int").alias("depth"))
    buckets = seeds.agg(F.count_distinct("seed")).first()[0] // BUCKET + 1
    bucket = F.pmod(F.xxhash64("seed"), F.lit(buckets))
    place = F.row_number().over(Window.partitionBy("depth", "bucket").orderBy("seed")) - 1
    return (
        per_seed.withColumn("bucket", bucket)
        .withColumn("place", place)
        .select(
            "seed",
            "depth",
            (F.col("bucket") + F.floor(F.col("place") / BLOCK) * buckets).alias("block"),
            (F.col("place") % BLOCK).alias("bit"),
        )
    )


def _users_per_bit(reached: DataFrame, masks: list[str]) -> DataFrame:
    """(depth, block, hop, bit, users): in how many rows each bit of the bitmap ``masks`` is set."""
    group = ["depth", "block", "hop"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, ...], np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, words = (np.stack([batch[c].to_numpy() for c in names], axis=1).astype("<i8") for names in (group, masks))
            order = np.lexsort(keys.T)
            keys, words = keys[order], words[order]
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                bits = np.unpackbits(words[start:end].view(np.uint8), axis=1, bitorder="little")
                key = tuple(keys[start].tolist())
                totals[key] = totals.get(key, 0) + bits.sum(axis=0, dtype=np.int64)
        for key, users in totals.items():
            bit = np.flatnonzero(users)
            columns = [np.full(len(bit), k) for k in key] + [bit, users[bit]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [*group, "bit", "users"])

    counted = reached.select(*group, *masks).mapInArrow(count, "depth long, block long, hop long, bit long, users long")
    return counted.groupBy(*group, "bit").agg(F.sum("users").alias("users"))


def reach_counts(edges: DataFrame, seeds: DataFrame, store: VersionedTable | str | None = None) -> DataFrame:
    """(seed, hop, users): how many users each seed reaches first at each hop, itself at hop 0.

    ``seeds`` has columns seed and hops, the depth wanted for that seed. All
    seeds advance together, up to ``BLOCK`` to a row: the bitmap of a row
    (depth, block, id, mask_0, mask_1, ...) says which seeds of a block
    reached the user at this hop. One aggregation a hop merges what arrives
    at a user and takes away what came before. Each hop is a step of
    ``store``, and a rerun resumes after the last saved one.
    """
    spark = edges.sparkSession
    table = _store(spark, store, "reach-each")
    user = ["depth", "block", "id"]
    limits_table = VersionedTable(spark, table.path + ".limits")
    if limits_table.last_step() is None:
        limits_table.commit(_numbered(seeds), step=0)
    limits = limits_table.read(0, "seed long, depth int, block long, bit int")
    deepest, last_bit = limits.agg(F.max("depth"), F.max("bit")).first()
    deepest = deepest or 0
    masks = [f"mask_{i}" for i in range((last_bit or 0) // 64 + 1)]
    schema = ", ".join(["depth int, block long, id long", *(f"{m} long" for m in masks)])
    nobody = F.lit(0).cast("long")
    if table.last_step() is None:
        own_bit = F.expr("shiftleft(1L, bit % 64)")
        own = [F.when(F.floor(F.col("bit") / 64) == i, own_bit).otherwise(nobody).alias(m) for i, m in enumerate(masks)]
        table.commit(limits.select("depth", "block", F.col("seed").alias("id"), *own), step=0)
    last = table.last_step()
    e = pinned_edges(edges, table).select(F.col("src").alias("id"), "dst")
    for hop in range(last + 1, deepest + 1):
        frontier = table.read(hop - 1, schema).where(F.col("depth") >= hop)
        if _is_empty(frontier):
            break
        new, old = ([F.col(m).alias(f"{state}_{m}") for m in masks] for state in ("new", "old"))
        no_new, no_old = ([nobody.alias(f"{state}_{m}") for m in masks] for state in ("new", "old"))
        arriving = frontier.join(e, "id").select("depth", "block", F.col("dst").alias("id"), *new, *no_old)
        before = table.read_all(schema, upto=hop - 1).where(F.col("depth") >= hop).select(*user, *no_new, *old)
        found = (
            arriving.unionByName(before)
            .groupBy(*user)
            .agg(*[F.bit_or(f"{state}_{m}").alias(f"{state}_{m}") for state in ("new", "old") for m in masks])
            .select(*user, *[F.expr(f"new_{m} & ~old_{m}").alias(m) for m in masks])
            .where(" OR ".join(f"{m} <> 0" for m in masks))
        )
        table.commit(found, step=hop)
    reached = table.read_all(schema, upto=deepest).withColumnRenamed("step", "hop")
    per_bit = _users_per_bit(reached, masks).withColumn("hop", F.col("hop").cast("int"))
    return per_bit.join(limits, ["depth", "block", "bit"]).select("seed", "hop", "users")


def closure_step(edges: DataFrame, source: int) -> DataFrame:
    """One reduce-side closure round from ``source``, as a bag of pairs.

    D = distinct edges; H = users h with (h, source) in D; X = one row
    (source, v) per (h, v) in D with h in H and v != source. The output is D
    and X, each row also reversed: 2 * (|D| + |X|) rows. Only a stored
    (h, source) makes h a link.
    """
    s = F.lit(source).cast("bigint")
    d = edges.select("src", "dst").distinct()
    linked = d.where(F.col("dst") == s).select("src")
    x = d.join(linked, "src", "left_semi").where(F.col("dst") != s).select(s.alias("src"), "dst")
    return symmetrize(d.unionByName(x))


def reach_by_closure(
    edges: DataFrame,
    source: int,
    rounds: int,
    store: VersionedTable | str | None = None,
) -> DataFrame:
    """``rounds`` closure steps from ``source``, then its distinct neighbours (id).

    On symmetric input each round adds one hop, so the result is everyone
    within ``rounds + 1`` hops except the source, which appears only with a
    self-loop. Each round's pairs are saved as a step of ``store`` and read
    by the next round; a rerun resumes after the last saved round.
    """
    from amity.operators.edges import neighbors

    if rounds < 0:
        raise ValueError("rounds must be >= 0")
    spark = edges.sparkSession
    table = _store(spark, store, "closure")
    schema = "src long, dst long"
    last = table.last_step()
    if last is None:
        table.commit(edges.select("src", "dst"), step=0)
        last = 0
    for r in range(last + 1, rounds + 1):
        table.commit(closure_step(table.read(r - 1, schema), source), step=r)
    return neighbors(table.read(rounds, schema), source)


def hop_counts(edges: DataFrame, source: int, hops: int, store: VersionedTable | str | None = None) -> DataFrame:
    """Users first reached at each hop from ``source`` and the running total.

    (hop, users, reached) for every hop 0..hops, zero rows included.
    """
    spark = edges.sparkSession
    found = reach(edges, spark.createDataFrame([(int(source),)], ID_SCHEMA), hops, store)
    per_hop = found.groupBy("hop").agg(F.count(F.lit(1)).alias("users"))
    all_hops = spark.range(hops + 1).select(F.col("id").cast("int").alias("hop"))
    w = Window.orderBy("hop").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        all_hops.join(per_hop, "hop", "left")
        .select("hop", F.coalesce("users", F.lit(0)).cast("long").alias("users"))
        .withColumn("reached", F.sum("users").over(w).cast("long"))
    )


def distance(edges: DataFrame, a: int, b: int, limit: int, store: VersionedTable | str | None = None) -> int | None:
    """Length of a shortest path from ``a`` to ``b`` if at most ``limit``, else None.

    Searches from both ends, always on from the end that found fewer users
    last, until the two meet. Two searches of half the depth visit far fewer
    users than one, above all around popular ones. Steps follow edge
    direction, against it from ``b``. Each end's hops are saved next to
    ``store``, and a rerun resumes after them.
    """
    if a == b:
        return 0
    spark = edges.sparkSession
    table = _store(spark, store, "distance")
    e = pinned_edges(edges, table)
    ways = (e, e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    ends = [VersionedTable(spark, f"{table.path}.{name}") for name in ("start", "goal")]
    for end, user in zip(ends, (a, b)):
        end.commit(spark.createDataFrame([(int(user),)], ID_SCHEMA), step=0)
    hops, sizes = [0, 0], [1, 1]
    while sum(hops) < limit:
        i = int(sizes[1] < sizes[0])
        hops[i] += 1
        if ends[i].folder(hops[i]) is None:
            ends[i].commit(newly_found(ways[i], ends[i], hops[i]), step=hops[i])
        found = ends[i].read(hops[i], ID_SCHEMA)
        sizes[i] = found.count()
        if not sizes[i]:
            return None
        if not found.join(ends[1 - i].read(hops[1 - i], ID_SCHEMA), "id", "left_semi").isEmpty():
            return sum(hops)
    return None
