"""Queries over the follow-event stream of a graph folder.

Each query runs its streaming job over ``follow_events`` with a fresh work
folder under the session's shared work root and returns the job's stored
result. The batch-only reports (follows at a past moment, late events) read
the same table directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.plans import reach as reach_plans
from amity.sources import sinks
from amity.sources.lines import read_table
from amity.sources.tables import new_folder
from amity.streaming import jobs
from amity.streaming.source import clean


def _events_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/follow_events.parquet"


def dedupe_follow_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean follow events, one row per event_id."""
    return jobs.dedupe_events(spark, _events_path(folder), new_folder(spark, "events"))


def current_follows(spark: SparkSession, folder: str) -> DataFrame:
    """The current follows (src_user, dst_user, followed_at) after all events."""
    return jobs.current_follows_stream(spark, _events_path(folder), new_folder(spark, "current-follows"))


def follows_as_of(spark: SparkSession, folder: str, as_of: str = "2026-03-01 00:00:00") -> DataFrame:
    """Who followed whom at ``as_of`` (UTC), whenever the events arrived."""
    return jobs.follows_as_of(read_table(spark, folder, "follow_events"), as_of)


def late_follow_events(spark: SparkSession, folder: str, threshold_seconds: int = 7200) -> DataFrame:
    """Clean events that arrived more than the threshold after they happened."""
    return jobs.late_events(read_table(spark, folder, "follow_events"), threshold_seconds)


def export_follow_snapshot_job(spark: SparkSession, events_path: str, work: str, output: str) -> DataFrame:
    """Write the current follows as ``src,dst`` text lines to a new folder."""
    current = jobs.current_follows_stream(spark, events_path, work)
    lines = current.select(F.concat_ws(",", F.col("src_user").cast("string"), F.col("dst_user").cast("string")).alias("value"))
    sinks.write_lines(lines, output)
    return spark.read.text(output)


def export_follow_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The current follows as comma-separated follow lines, read back from text."""
    work = new_folder(spark, "snapshot")
    return export_follow_snapshot_job(spark, _events_path(folder), work, work + "/lines")


def stream_mutual_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Current mutual pairs with the time they became mutual."""
    return jobs.mutual_pairs_stream(spark, _events_path(folder), new_folder(spark, "mutual-stream"))


def stream_follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current follower and following counts per user."""
    return jobs.follower_counts_stream(spark, _events_path(folder), new_folder(spark, "counts-stream"))


def stream_new_follows_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Follow events and distinct followers per followed user and hour."""
    return jobs.hourly_follows_stream(spark, _events_path(folder), new_folder(spark, "hourly"))


def stream_new_mutuals_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Events per day that turned a pair mutual, and the pairs they concern."""
    return jobs.new_mutuals_stream(spark, _events_path(folder), new_folder(spark, "new-mutuals"))


def incremental_adjacency_update(spark: SparkSession, folder: str) -> DataFrame:
    """The mutual-friend adjacency kept current from the event stream."""
    return jobs.adjacency_stream(spark, _events_path(folder), new_folder(spark, "adjacency-stream"))


def approx_distinct_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct followers per user from the event stream."""
    return jobs.distinct_followers_stream(spark, _events_path(folder), new_folder(spark, "followers-sketch"))


def stream_reach_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Reach of every valid request's source in the current mutual graph."""
    requests = reach_plans.parse_reach_requests(spark, folder)
    return jobs.reach_watch_stream(spark, _events_path(folder), requests, new_folder(spark, "reach-watch"))


def follow_back_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Every new follow with its outcome and the chance of a return as estimated when it was made."""
    from amity.operators.followback import score_new_follows

    return score_new_follows(clean(read_table(spark, folder, "follow_events")), read_table(spark, folder, "follow_context"))
