"""Batch jobs over follow lines: parsing, mutual pairs, stored tables, statistics.

Two kinds of functions live here. Jobs take explicit input and output
locations and write their results (text folders, stored tables, quarantine
tables). Queries take ``(spark, folder)`` for a folder of raw input tables,
run the job where there is one, and return the result as a DataFrame; a
query that writes puts its output in a fresh folder under the session's
shared work root and reads it back, so the returned rows are what was
stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.ids import is_blank
from amity.operators import adjacency, audiences, edges, stats
from amity.operators.communities import communities
from amity.operators.components import component_sizes as sizes_of_components
from amity.operators.components import connected_components as components_of
from amity.plans import inputs
from amity.sources import sinks
from amity.sources.lines import (
    classify_follow_lines,
    classify_pair_lines,
    parse_follow_lines,
    parse_pair_lines,
)
from amity.sources.tables import VersionedTable, check_same_job, new_folder

# ---------------------------------------------------------------- jobs


def quarantine_folder(output: str) -> str:
    """Where a job that writes ``output`` keeps the rows it rejected."""
    return output.rstrip("/") + ".quarantine"


def build_mutual_pairs_job(spark: SparkSession, lines_path: str, output: str, strict: bool = False) -> None:
    """Write the mutual pairs of follow lines as ``src<TAB>dst`` text to ``output``.

    Malformed lines are written with file, line and reason to the quarantine
    folder next to ``output``; in strict mode the first one fails the job.
    ``output`` must not exist yet.
    """
    parsed = parse_follow_lines(inputs.load_lines(spark, lines_path), strict)
    sinks.write_pairs(edges.mutual_edges(parsed.rows), output)
    if not strict:
        parsed.rejects.write.mode("errorifexists").parquet(quarantine_folder(output))


def build_repeated_pairs_job(spark: SparkSession, lines_path: str, output: str) -> None:
    """Write the repeated pairs of follow lines as text; quarantine bad lines."""
    parsed = parse_follow_lines(inputs.load_lines(spark, lines_path))
    sinks.write_pairs(edges.repeated_pairs(parsed.rows), output)
    parsed.rejects.write.mode("errorifexists").parquet(quarantine_folder(output))


def load_edge_table_job(
    spark: SparkSession, lines_path: str, table_path: str, seen_path: str, user: int, ranges: int = 10
) -> None:
    """Replace the edge table with both orientations of each mutual pair.

    Also replaces the visited set with the single ``user``. Malformed follow
    lines go to the quarantine folder next to the table.
    """
    parsed = parse_follow_lines(inputs.load_lines(spark, lines_path))
    table = VersionedTable(spark, table_path)
    sinks.write_edge_table(edges.mutual_edges(parsed.rows), table, ranges)
    sinks.replace_seen(spark, VersionedTable(spark, seen_path), spark.createDataFrame([(int(user),)], "id long"))
    parsed.rejects.write.mode("append").parquet(quarantine_folder(table_path))


def load_adjacency_job(
    spark: SparkSession,
    lines_path: str,
    table_path: str,
    seen_path: str,
    user: int,
    undirected: bool,
    ranges: int | None = 10,
    strict: bool = False,
) -> None:
    """Replace the adjacency table from tab-separated pair lines (``'fail'`` mode).

    Undirected lists hold both ends of every pair; directed lists only the
    second id under the first. The table is stored ordered by id, in
    ``ranges`` key ranges or unsplit (None). The visited set is replaced
    with the single ``user``.
    """
    parsed = parse_pair_lines(inputs.load_lines(spark, lines_path), "fail", strict)
    rows = parsed.rows.select("src", "dst")
    adj = adjacency.adjacency_undirected(rows) if undirected else adjacency.adjacency_directed(rows)
    sinks.write_adjacency_table(adj, VersionedTable(spark, table_path), ranges)
    sinks.replace_seen(spark, VersionedTable(spark, seen_path), spark.createDataFrame([(int(user),)], "id long"))
    if not strict:
        parsed.rejects.write.mode("append").parquet(quarantine_folder(table_path))


def encode_adjacency_job(spark: SparkSession, lines_path: str, output: str) -> None:
    """Write the mutual-friend adjacency as padded text rows (row_key, friends)."""
    mutual = edges.mutual_edges(parse_follow_lines(inputs.load_lines(spark, lines_path)).rows)
    encoded = adjacency.encode_adjacency(adjacency.adjacency_undirected(mutual))
    encoded.write.mode("errorifexists").parquet(output)


# ------------------------------------------------------------- queries


def parse_follow_lines_query(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Typed follows with their file and line, one per valid follow line; the rest is quarantined."""
    return inputs.quarantined(inputs.parsed_follows(spark, folder), "follow-lines", quarantine)


def parse_pair_lines_query(
    spark: SparkSession, folder: str, mode: str = "drop", quarantine: str | None = None
) -> DataFrame:
    """Typed pairs with their file and line, one per valid pair line; the rest is quarantined."""
    parsed = parse_pair_lines(inputs.line_table(spark, folder, "pair_lines"), mode)
    return inputs.quarantined(parsed, "pair-lines", quarantine)


def canonical_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid follow as (smaller id, larger id), every row kept."""
    return edges.canonical_pairs(inputs.follows(spark, folder))


def symmetrize_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Both orientations of each mutual pair."""
    return edges.symmetrize(inputs.mutual_pairs(spark, folder))


def distinct_follows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct directed follow."""
    return edges.distinct_rows(inputs.follows(spark, folder))


def one_way_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct follows that are never returned."""
    return edges.one_way_follows(inputs.follows(spark, folder))


def build_mutual_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual pairs written as tab-separated text by the job, read back."""
    out = new_folder(spark, "mutual-pairs")
    build_mutual_pairs_job(spark, f"{folder}/follow_lines.parquet", out)
    return sinks.read_pairs_text(spark, out)


def build_repeated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated undirected pairs written as text by the job, read back."""
    out = new_folder(spark, "repeated-pairs")
    build_repeated_pairs_job(spark, f"{folder}/follow_lines.parquet", out)
    return sinks.read_pairs_text(spark, out)


def load_edge_table(spark: SparkSession, folder: str, user: int = 41) -> DataFrame:
    """The keyed edge table stored by the load job, read back."""
    table_path = new_folder(spark, "edge-table")
    load_edge_table_job(spark, f"{folder}/follow_lines.parquet", table_path, table_path + ".seen", user)
    return sinks.read_stored(VersionedTable(spark, table_path))


def _load_adjacency(spark: SparkSession, folder: str, user: int, undirected: bool, ranges: int | None) -> DataFrame:
    table_path = new_folder(spark, "adjacency")
    load_adjacency_job(
        spark, f"{folder}/pair_lines.parquet", table_path, table_path + ".seen", user, undirected, ranges
    )
    return sinks.read_stored(VersionedTable(spark, table_path))


def load_undirected_adjacency(spark: SparkSession, folder: str, user: int = 41) -> DataFrame:
    """Undirected adjacency of the pair lines, stored in 10 key ranges, read back."""
    return _load_adjacency(spark, folder, user, True, 10)


def load_directed_adjacency(spark: SparkSession, folder: str, user: int = 41) -> DataFrame:
    """Directed out-lists of the pair lines, stored in 10 key ranges, read back."""
    return _load_adjacency(spark, folder, user, False, 10)


def load_directed_adjacency_unsplit(spark: SparkSession, folder: str, user: int = 41) -> DataFrame:
    """Directed out-lists stored as one globally sorted range, read back."""
    return _load_adjacency(spark, folder, user, False, None)


def encode_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual-friend adjacency as padded text, written by the job, read back."""
    out = new_folder(spark, "encoded-adjacency")
    encode_adjacency_job(spark, f"{folder}/follow_lines.parquet", out)
    return spark.read.parquet(out)


def decode_friend_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Stored text friend lists as typed adjacency."""
    return inputs.friend_lists(spark, folder)


def lookup_friends(spark: SparkSession, folder: str) -> DataFrame:
    """(start user, listed friend) for every start row and stored list entry.

    The join is on exploded list entries, so a popular user's long list is
    many rows that adaptive execution can split, not one array in one task.
    """
    starts = inputs.start_rows(spark, folder).select("id")
    return starts.join(inputs.list_entries(spark, folder), "id").select("id", "friend")


def asymmetric_friend_entries(spark: SparkSession, folder: str) -> DataFrame:
    """List entries whose friend does not list the user back (id, friend, has_row).

    One anti-join of the distinct entries with their own reverses, then a
    check of which friends have a row at all.
    """
    entries = inputs.list_entries(spark, folder).where(F.col("friend") != F.col("id")).distinct()
    reverse = entries.select(F.col("friend").alias("id"), F.col("id").alias("friend"))
    missing = entries.join(reverse, ["id", "friend"], "left_anti")
    owners = inputs.list_owners(spark, folder).select(F.col("id").alias("friend"), F.lit(True).alias("has_row"))
    return missing.join(owners, "friend", "left").select(
        "id", "friend", F.coalesce("has_row", F.lit(False)).alias("has_row")
    )


def friend_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual friends per user, and whether the user has a self-pair."""
    return stats.friend_counts(inputs.mutual_pairs(spark, folder))


def friend_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many users have each number of mutual friends."""
    return stats.friend_count_histogram(friend_counts(spark, folder))


def top_friend_counts(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n users with most mutual friends, ranked."""
    return stats.top_friend_counts(friend_counts(spark, folder), n)


def approx_friend_count_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of mutual-friend counts, with the exact maximum."""
    return stats.friend_count_percentiles(friend_counts(spark, folder))


def common_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Shared friends of every pair of mutual friends."""
    return stats.common_friends(inputs.mutual_pairs(spark, folder))


def friend_suggestions(spark: SparkSession, folder: str, n: int = 10, max_degree: int = 1000) -> DataFrame:
    """Top friends-of-friends suggestions per user."""
    return stats.friend_suggestions(inputs.mutual_pairs(spark, folder), n, max_degree)


def follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct followers and followed users per user."""
    return stats.follower_counts(inputs.follows(spark, folder))


def reciprocity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct follows, mutual pairs, one-way follows, reciprocity, self-follows, malformed lines."""
    return stats.reciprocity_summary(classify_follow_lines(inputs.follow_lines(spark, folder)))


def malformed_line_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, malformed lines and blank lines per input file of both line tables."""

    def summary(classified: DataFrame, name: str) -> DataFrame:
        return classified.groupBy("source_file").agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("reason").isNotNull()).alias("malformed"),
            F.count_if(F.col("value").isNull() | is_blank("value")).alias("blank"),
        )

    follow = summary(classify_follow_lines(inputs.follow_lines(spark, folder)), "follow_lines")
    pair = summary(classify_pair_lines(inputs.line_table(spark, folder, "pair_lines"), "drop"), "pair_lines")
    return follow.unionByName(pair).select(
        "table_name", "source_file", F.col("lines").cast("long"), F.col("malformed").cast("long"), F.col("blank").cast("long")
    )


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every user of a mutual pair with its component's smallest id."""
    return components_of(inputs.mutual_pairs(spark, folder))


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Users and mutual pairs per connected component."""
    mutual = inputs.mutual_pairs(spark, folder)
    return sizes_of_components(mutual, components_of(mutual))


def friend_communities_job(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Group the users of the follow files into communities, with all steps saved under ``work``.

    A rerun with the same ``work`` goes on after the last saved step.
    """
    check_same_job(spark, work, "friend-communities", folder)
    mutual = VersionedTable(spark, f"{work}/mutual")
    if mutual.last_step() is None:
        mutual.commit(inputs.mutual_pairs(spark, folder), step=0)
    return communities(mutual.read(0, "src long, dst long"), f"{work}/levels")


def friend_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Every user with a friend, and the least id of the community it belongs to."""
    return friend_communities_job(spark, folder, new_folder(spark, "friend-communities"))


def triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles of the mutual-friendship graph through each user."""
    return stats.triangle_counts(stats.common_friends(inputs.mutual_pairs(spark, folder)))


def follow_skew_report(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The most-followed users and their share of all valid follow lines."""
    return stats.follow_skew(inputs.follows(spark, folder), n)


def similar_audiences(spark: SparkSession, folder: str, min_shared: int = 3, min_similarity: float = 0.3) -> DataFrame:
    """Pairs of users who are followed by largely the same people."""
    return audiences.similar_audiences(inputs.follows(spark, folder), min_shared, min_similarity)
