"""Text and table sinks of the follow graph, and readers for what they write.

Text sinks write one record per line to a new folder and refuse an existing
one, so a rerun never mixes its output with an earlier run's. Stored tables
(edge table, adjacency table, visited set) are replaced by committing a new
version of a :class:`~amity.sources.tables.VersionedTable`: readers of the
old version are never disturbed, and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.ids import pad_id
from amity.operators.edges import symmetrize
from amity.sources.lines import parse_pair_lines, read_text_lines
from amity.sources.tables import VersionedTable


def write_pairs(pairs: DataFrame, path: str) -> None:
    """Write pairs as text lines ``src<TAB>dst``; an existing folder is an error."""
    pairs.select(F.concat_ws("\t", F.col("src").cast("string"), F.col("dst").cast("string")).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def write_lines(df: DataFrame, path: str, column: str | None = None) -> None:
    """Write one value per text line (ids, neighbour lists, raw lines)."""
    column = column or df.columns[0]
    df.select(F.col(column).cast("string").alias("value")).write.mode("errorifexists").text(path)


def read_pairs_text(spark: SparkSession, path: str, mode: str = "drop") -> DataFrame:
    """Read tab-separated pair files back as (src, dst)."""
    return parse_pair_lines(read_text_lines(spark, path), mode).rows.select("src", "dst")


def read_ids_text(spark: SparkSession, path: str) -> DataFrame:
    """Read one-id-per-line files back as (id)."""
    from amity.sources.lines import parse_start_lines

    return parse_start_lines(read_text_lines(spark, path)).rows.select("id")


def read_follows_text(spark: SparkSession, path: str) -> DataFrame:
    """Read comma-separated follow files as (src, dst), valid lines only."""
    from amity.sources.lines import parse_follow_lines

    return parse_follow_lines(read_text_lines(spark, path)).rows.select("src", "dst")


def edge_table(mutual: DataFrame) -> DataFrame:
    """Both orientations of each mutual pair keyed ``pad(src)_pad(dst)``.

    A self-pair gives one row; ``edge_key`` is unique.
    """
    return (
        symmetrize(mutual)
        .distinct()
        .select(F.concat_ws("_", pad_id("src"), pad_id("dst")).alias("edge_key"), "src", "dst")
    )


def store_ordered(df: DataFrame, table: VersionedTable, key: str, ranges: int | None = 10) -> int:
    """Commit ``df`` as the new version of ``table``, globally ordered by ``key``.

    With ``ranges``, the version is split into that many contiguous key
    ranges, one ``key_range`` folder each, like a table pre-split at fixed
    bounds. Each range is written by many sorted partitions, not one task,
    so the write parallelism follows the cluster, not the number of ranges.
    With None, Spark samples the bounds for one global sort.
    """
    spark = df.sparkSession
    if not ranges:
        return table.commit(df.orderBy(key))
    ranges = int(ranges)
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(ranges, -(-wanted // ranges) * ranges)
    ordered = (
        df.repartitionByRange(parts, key)
        .withColumn("key_range", (F.spark_partition_id() * ranges / parts).cast("int"))
        .sortWithinPartitions("key_range", key)
    )
    return table.commit(ordered, partitionBy="key_range")


def read_stored(table: VersionedTable) -> DataFrame:
    """The latest version of a stored table without its storage columns."""
    df = table.read()
    return df.drop("key_range") if df is not None else df


def write_edge_table(mutual: DataFrame, table: VersionedTable, ranges: int | None = 10) -> int:
    """Replace the keyed edge table with a new version; returns its step."""
    return store_ordered(edge_table(mutual), table, "edge_key", ranges)


def write_adjacency_table(adj: DataFrame, table: VersionedTable, ranges: int | None = 10) -> int:
    """Replace the adjacency table (id, friends) with a new version, ordered by id."""
    return store_ordered(adj, table, "id", ranges)


def replace_seen(spark: SparkSession, table: VersionedTable, ids: DataFrame) -> int:
    """Replace the visited set with exactly ``ids``, discarding its old content."""
    return table.commit(ids.select(F.col("id").cast("long")).distinct())


def read_follows(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Comma-separated follow files as (src, dst); extra fields are ignored.

    In strict mode (the default) a short or non-integer line fails the job;
    otherwise bad lines are left out.
    """
    from amity.sources.lines import parse_follow_lines

    return parse_follow_lines(read_text_lines(spark, path), strict).rows.select("src", "dst")


def read_pairs(spark: SparkSession, path: str, on_malformed: str = "fail") -> DataFrame:
    """Tab-separated pair files as (src, dst).

    ``'fail'`` ignores extra fields and fails the job on a short or bad line;
    ``'drop'`` keeps only lines of exactly two integer fields.
    """
    if on_malformed == "fail":
        return parse_pair_lines(read_text_lines(spark, path), "fail", strict=True).rows.select("src", "dst")
    return parse_pair_lines(read_text_lines(spark, path), "drop").rows.select("src", "dst")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Frontier files, one id per line, as the set of ids (id)."""
    return read_ids_text(spark, path).distinct()
