"""Removal of users who asked to be forgotten from all stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.ids import parse_id
from amity.plans import inputs
from amity.sources.lines import read_table
from amity.sources.tables import VersionedTable, new_folder, stored

REPORT = "table_name string, removed long, changed long, kept long"


def _without(df: DataFrame, users: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key``, parsed as an id, names none of ``users``."""
    return df.withColumn("_named", parse_id(key)).join(users.withColumnRenamed("id", "_named"), "_named", "left_anti").drop("_named")


def lines_without(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Raw lines without a field that names one of ``users``.

    Fields end at a comma, semicolon or tab. Equal lines share their fate.
    """
    fields = lines.select("value", F.explode(F.split("value", "[,;\t]")).alias("field"))
    naming = fields.select("value", parse_id("field").alias("id")).join(users, "id", "left_semi").select("value").distinct()
    return lines.join(stored(naming, "lines-to-forget"), "value", "left_anti").select(lines.columns)


def lists_without(lists: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Friend lists (row_key, friends) without ``users``: unchanged rows, and rows that lost items."""
    # Items carry the number of their row, not its text, which can be as long as they are many.
    numbered = _without(lists, users, "row_key").withColumn("row", F.monotonically_increasing_id())
    rows = stored(numbered, "lists-to-keep")
    items = rows.select("row", F.posexplode(F.split("friends", ",")).alias("at", "item")).withColumn("id", parse_id("item"))
    naming = stored(items.join(users, "id", "left_semi").select("row").distinct(), "lists-to-change")
    left = items.join(naming, "row", "left_semi").join(users, "id", "left_anti")
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("at", "item"))), lambda x: x["item"])
    shorter = left.groupBy("row").agg(F.array_join(in_order, ",").alias("shorter"))
    new = naming.join(shorter, "row", "left").fillna("", ["shorter"])
    changed = stored(rows.join(new, "row").select("row_key", F.col("shorter").alias("friends")), "changed-lists")
    same = rows.join(naming, "row", "left_anti").select("row_key", "friends")
    return same, changed


def forget_users_job(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Write each table of ``folder`` without the start-file users as a new version under ``work``.

    Returns (table_name, removed, changed, kept) with counts of rows.
    """
    users = stored(inputs.start_users(spark, folder), "users-to-forget")
    events = read_table(spark, folder, "follow_events")
    either = F.explode(F.array("src_user", "dst_user")).alias("id")
    gone = stored(events.select("event_id", either).join(users, "id", "left_semi").select("event_id").distinct(), "events-to-forget")
    same, changed = lists_without(read_table(spark, folder, "friend_lists"), users)
    kept = {
        "follow_lines": lines_without(read_table(spark, folder, "follow_lines"), users),
        "pair_lines": lines_without(read_table(spark, folder, "pair_lines"), users),
        "friend_lists": same.unionByName(changed),
        "seen_keys": _without(read_table(spark, folder, "seen_keys"), users, "row_key"),
        "reach_requests": _without(read_table(spark, folder, "reach_requests"), users, "source_key"),
        "follow_events": events.join(gone, "event_id", "left_anti"),
        "follow_context": read_table(spark, folder, "follow_context").join(gone, "event_id", "left_anti"),
    }
    report = []
    for name, rows in kept.items():
        table = VersionedTable(spark, f"{work}/{name}")
        table.commit(rows)
        n = table.read().count()
        report.append((name, read_table(spark, folder, name).count() - n, changed.count() if name == "friend_lists" else 0, n))
    return spark.createDataFrame(report, REPORT)


def forget_users(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows of each table named the users of the start files and were removed or changed."""
    return forget_users_job(spark, folder, new_folder(spark, "forgotten"))
