"""Loading the raw inputs of a graph folder and the graphs derived from them.

A graph folder holds one Parquet table per raw input: ``follow_lines``,
``pair_lines``, ``start_lines`` (line files as rows of source_file, line_no,
value), ``friend_lists``, ``seen_keys``, ``reach_requests`` and
``follow_events``. The functions here turn them into the typed shapes the
operators take. They are lazy: nothing runs until a job writes or collects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.ids import parse_id, parse_id_list
from amity.operators.edges import mutual_edges, undirected_graph
from amity.sources.lines import (
    Parsed,
    decode_friend_lists,
    parse_follow_lines,
    parse_pair_lines,
    parse_start_lines,
    read_table,
    read_text_lines,
)
from amity.sources.tables import new_folder


def load_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw line rows from a Parquet line table or from a folder of text files."""
    p = path.rstrip("/")
    if p.endswith(".parquet"):
        return spark.read.parquet(p)
    return read_text_lines(spark, p)


def line_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw line table of the folder (source_file, line_no, value)."""
    return read_table(spark, folder, name)


def follow_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_table(spark, folder, "follow_lines")


def parsed_follows(spark: SparkSession, folder: str, strict: bool = False) -> Parsed:
    return parse_follow_lines(follow_lines(spark, folder), strict)


def follows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid follows (src, dst) of the folder's follow lines, as a bag."""
    return parsed_follows(spark, folder).rows.select("src", "dst")


def mutual_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual pairs (src <= dst) of the folder's follow lines."""
    return mutual_edges(follows(spark, folder))


def friendship_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Directed edges, both ways, of the undirected mutual-friendship graph."""
    return undirected_graph(mutual_pairs(spark, folder))


def pairs(spark: SparkSession, folder: str, mode: str = "drop") -> DataFrame:
    """Valid pairs (src, dst) of the folder's pair lines in ``mode``."""
    return parse_pair_lines(line_table(spark, folder, "pair_lines"), mode).rows.select("src", "dst")


def start_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid start-user rows (source_file, line_no, id), not deduplicated."""
    return parse_start_lines(read_table(spark, folder, "start_lines")).rows


def start_users(spark: SparkSession, folder: str) -> DataFrame:
    return start_rows(spark, folder).select("id").distinct()


def friend_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Typed stored adjacency (id, friends) of the folder's friend lists."""
    return decode_friend_lists(read_table(spark, folder, "friend_lists"))


def list_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry (id, friend) of the stored lists, duplicates kept.

    Rows whose keys name the same user contribute to the same id, as in the
    decoded lists; each list is exploded where it is read.
    """
    raw = read_table(spark, folder, "friend_lists")
    return raw.select(parse_id("row_key").alias("id"), F.explode(parse_id_list("friends")).alias("friend")).where(
        F.col("id").isNotNull()
    )


def list_owners(spark: SparkSession, folder: str) -> DataFrame:
    """The users (id) that have a stored list, empty or not."""
    raw = read_table(spark, folder, "friend_lists")
    return raw.select(parse_id("row_key").alias("id")).where(F.col("id").isNotNull()).distinct()


def list_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct directed edges (src, dst) of the folder's stored friend lists."""
    return edges_of_lists(read_table(spark, folder, "friend_lists"))


def edges_of_lists(raw: DataFrame) -> DataFrame:
    """Distinct directed edges (src, dst) of friend lists (row_key, friends).

    Lists are exploded where they are read, so a long list becomes rows
    before any shuffle instead of travelling as one array value.
    """
    return (
        raw.select(parse_id("row_key").alias("src"), F.explode(parse_id_list("friends")).alias("dst"))
        .where(F.col("src").isNotNull())
        .distinct()
    )


def quarantined(parsed: Parsed, name: str, quarantine: str | None = None) -> DataFrame:
    """The typed rows, after storing the rejected ones.

    They go to a new folder under the work root, or to ``quarantine``.
    """
    parsed.rejects.write.mode("errorifexists").parquet(quarantine or new_folder(parsed.rejects.sparkSession, f"{name}-quarantine"))
    return parsed.rows
