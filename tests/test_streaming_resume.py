"""Streaming jobs over events arriving in several files and several runs.

The events of the small scale are split by arrival time into four files.
Each job takes them one file per micro-batch; in the resume case the job
first sees only the first two files, stops, and is rerun with the same work
folder after the other two arrive. Either way the result must equal the
reference SQL over all events.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from amity.plans import reference_sql as ref
from amity.streaming import jobs
from tests.compare import assert_same_bag
from tests.conftest import duck_for

PARTS = 4


@pytest.fixture(scope="module")
def event_files(spark, small_dir):
    root = tempfile.mkdtemp(prefix="events-split-")
    events = spark.read.parquet(os.path.join(small_dir, "follow_events.parquet"))
    with_us = events.withColumn("_us", F.unix_micros("ingest_time"))
    cuts = with_us.approxQuantile("_us", [0.25, 0.5, 0.75], 0.0)
    edges = [float("-inf"), *cuts, float("inf")]
    files = []
    for i in range(PARTS):
        part = with_us.where((F.col("_us") > edges[i]) & (F.col("_us") <= edges[i + 1])).drop("_us")
        path = os.path.join(root, f"staging-{i}")
        part.coalesce(1).write.parquet(path)
        files.append(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")))
    return files


def _arrive(files, folder, which):
    os.makedirs(folder, exist_ok=True)
    for i in which:
        shutil.copy(files[i], os.path.join(folder, f"events-{i:03d}.parquet"))


JOBS = [
    ("dedupe", jobs.dedupe_events, ref.CLEAN_EVENTS_SQL),
    ("current", jobs.current_follows_stream, ref.CURRENT_FOLLOWS_SQL),
    ("mutual", jobs.mutual_pairs_stream, ref.CURRENT_MUTUAL_PAIRS_SQL),
    ("counts", jobs.follower_counts_stream, ref.CURRENT_FOLLOWER_COUNTS_SQL),
    ("adjacency", jobs.adjacency_stream, ref.STREAM_ADJACENCY_SQL),
    ("new_mutuals", jobs.new_mutuals_stream, ref.DAILY_NEW_MUTUALS_SQL),
    ("hourly", jobs.hourly_follows_stream, ref.HOURLY_FOLLOWS_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_resumes_to_the_same_result(spark, small_dir, event_files, name, job, sql):
    base = tempfile.mkdtemp(prefix=f"resume-{name}-")
    incoming, work = os.path.join(base, "incoming"), os.path.join(base, "work")
    _arrive(event_files, incoming, [0, 1])
    job(spark, incoming, work, files_per_batch=1)
    _arrive(event_files, incoming, [2, 3])
    result = job(spark, incoming, work, files_per_batch=1)
    assert_same_bag(result, duck_for(small_dir), sql)


@pytest.mark.parametrize("name,job,sql", JOBS[:5], ids=[j[0] for j in JOBS[:5]])
def test_job_ignores_arrival_order(spark, small_dir, event_files, name, job, sql):
    base = tempfile.mkdtemp(prefix=f"reversed-{name}-")
    incoming = os.path.join(base, "incoming")
    os.makedirs(incoming)
    for n, i in enumerate(reversed(range(PARTS))):
        shutil.copy(event_files[i], os.path.join(incoming, f"events-{n:03d}.parquet"))
    result = job(spark, incoming, os.path.join(base, "work"), files_per_batch=1)
    assert_same_bag(result, duck_for(small_dir), sql)


def test_replayed_batch_changes_nothing(spark, small_dir, event_files):
    base = tempfile.mkdtemp(prefix="replay-")
    incoming, work = os.path.join(base, "incoming"), os.path.join(base, "work")
    _arrive(event_files, incoming, range(PARTS))
    first = jobs.current_follows_stream(spark, incoming, work, files_per_batch=2).collect()
    again = jobs.current_follows_stream(spark, incoming, work, files_per_batch=2).collect()
    assert sorted(first) == sorted(again)


def test_hourly_counts_after_a_rerun_without_new_events(spark, small_dir, event_files):
    base = tempfile.mkdtemp(prefix="hourly-again-")
    incoming, work = os.path.join(base, "incoming"), os.path.join(base, "work")
    _arrive(event_files, incoming, range(PARTS))
    jobs.hourly_follows_stream(spark, incoming, work)
    assert_same_bag(jobs.hourly_follows_stream(spark, incoming, work), duck_for(small_dir), ref.HOURLY_FOLLOWS_SQL)


def test_reach_watch_answers_new_requests_without_new_events(spark, small_dir, event_files):
    from amity.plans.reach import parse_reach_requests

    base = tempfile.mkdtemp(prefix="watch-again-")
    incoming, work = os.path.join(base, "incoming"), os.path.join(base, "work")
    _arrive(event_files, incoming, range(PARTS))
    requests = parse_reach_requests(spark, small_dir)
    jobs.reach_watch_stream(spark, incoming, requests.orderBy("request_id").limit(2), work)
    assert_same_bag(jobs.reach_watch_stream(spark, incoming, requests, work), duck_for(small_dir), ref.WATCHED_REACH_SQL)


def test_days_on_which_a_pair_became_mutual(spark):
    """Any order of the events gives the same days; a copy of an event counts once."""
    events = [  # day of January 2026, event_id, up, follows
        (1, 1, True, True),
        (2, 2, False, True),
        (3, 3, True, False),
        (5, 4, True, True),
        (5, 5, True, False),
        (5, 6, True, True),
        (6, 7, False, True),
    ]
    schema = "history array<struct<event_time:timestamp,ingest_time:timestamp,event_id:bigint,up:boolean,follows:boolean>>"

    def at(day):
        return dt.datetime(2026, 1, day, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)

    history = [(at(day), at(9), i, up, follows) for day, i, up, follows in events]
    rows = [(history,), (history[::-1] + history[:2],), (history[:1],)]
    found = spark.createDataFrame(rows, schema).select(jobs.new_mutual_days(F.col("history")).alias("days")).collect()
    days = [dt.date(2026, 1, day) for day in (2, 5, 5)]
    assert [r.days for r in found] == [days, days, []]
