"""Operators on edge lists: DataFrames of (src long, dst long).

A follow is a directed edge; a pair is an edge whose direction may or may not
matter. These operators are single projections or a single aggregation, so
each costs at most one shuffle, and every aggregation is keyed by the pair,
never by one user: a popular user's edges spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that share the rows of an aggregation whose keys hardly repeat.
LEAST_TASKS = 200


def dealt_by(rows: DataFrame, *keys: str, least: int = LEAST_TASKS) -> DataFrame:
    """``rows`` dealt out by ``keys``, ahead of an aggregation by keys that hardly repeat.

    Aggregating such rows where they are read would hold nearly all rows of a
    file split in memory. The number of tasks is that of the session's
    shuffles, ``least`` at least. It is given to Spark as a number,
    since Spark would otherwise merge the shares into large ones.
    """
    tasks = max(least, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(tasks, *keys)


def canonical_pairs(edges: DataFrame) -> DataFrame:
    """Give (a, b) and (b, a) one identity (min, max); every row is kept.

    Rows with a null end are dropped first, since ``least`` would otherwise
    turn them into self-loops.
    """
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )


def symmetrize(edges: DataFrame) -> DataFrame:
    """Each edge and its reverse: exactly twice the rows, self-loops too.

    One scan: each row becomes two through ``inline`` of a two-element array.
    """
    both = F.array(
        F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(F.inline(both))


def mutual_edges(follows: DataFrame) -> DataFrame:
    """One row (src <= dst) per pair of users who follow each other.

    A self-follow qualifies on its own. Duplicates, order and orientation of
    the input do not matter. Planned as one aggregation on the canonical pair.
    Most pairs occur once or twice, so follows are dealt out by pair before
    they are aggregated; a task then holds its share of the pairs, not nearly
    all follows of a file split.
    """
    directions = follows.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
        (F.col("src") <= F.col("dst")).alias("_forward"),
        (F.col("src") >= F.col("dst")).alias("_backward"),
    )
    return (
        dealt_by(directions, "src", "dst")
        .groupBy("src", "dst")
        .agg(F.bool_or("_forward").alias("_forward"), F.bool_or("_backward").alias("_backward"))
        .where(F.col("_forward") & F.col("_backward"))
        .select("src", "dst")
    )


def repeated_pairs(follows: DataFrame) -> DataFrame:
    """Ordered pairs occurring more than once once follows are symmetrized.

    Each follow counts as (a, b) and (b, a); a pair occurring m times gives
    m - 1 identical rows. On input without repeated follows this is both
    orientations of each mutual pair; a one-way follow on two lines also
    qualifies. The output is a bag. Follows are dealt out by pair before they
    are counted, as in :func:`mutual_edges`.
    """
    counted = dealt_by(symmetrize(follows), "src", "dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_m"))
    return (
        counted.where(F.col("_m") > 1)
        .select("src", "dst", F.explode(F.sequence(F.lit(2), F.col("_m"))).alias("_copy"))
        .select("src", "dst")
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows (ids or edges); partial aggregation runs map-side."""
    return df.distinct()


def one_way_follows(follows: DataFrame) -> DataFrame:
    """Distinct follows (src != dst) whose reverse never occurs.

    One aggregation on the canonical pair decides both directions at once, so
    no self-join is needed.
    """
    flags = (
        follows.where(F.col("src") != F.col("dst"))
        .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(
            F.bool_or(F.col("src") < F.col("dst")).alias("_ab"),
            F.bool_or(F.col("src") > F.col("dst")).alias("_ba"),
        )
    )
    return flags.where(F.col("_ab") != F.col("_ba")).select(
        F.when(F.col("_ab"), F.col("a")).otherwise(F.col("b")).alias("src"),
        F.when(F.col("_ab"), F.col("b")).otherwise(F.col("a")).alias("dst"),
    )


def neighbors(edges: DataFrame, source: int) -> DataFrame:
    """Distinct users paired with ``source`` in either direction (id).

    The source itself appears only if it has a self-loop. The literal filter
    reaches the Parquet scan, so files whose statistics exclude the source
    are skipped.
    """
    s = F.lit(source).cast("bigint")
    return (
        edges.where((F.col("src") == s) | (F.col("dst") == s))
        .select(F.when(F.col("src") == s, F.col("dst")).otherwise(F.col("src")).alias("id"))
        .distinct()
    )


def undirected_graph(pairs: DataFrame, keep_loops: bool = False) -> DataFrame:
    """Distinct directed edges of the undirected graph on ``pairs`` (src, dst).

    Each pair gives both orientations; self-pairs are dropped unless
    ``keep_loops``, since a loop reaches nobody new.
    """
    sym = symmetrize(pairs)
    if not keep_loops:
        sym = sym.where(F.col("src") != F.col("dst"))
    return sym.distinct()
