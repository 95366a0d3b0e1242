"""Event-stream queries against their reference SQL, run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from amity.plans import events, reference_sql as ref
from tests.compare import assert_same_bag

CASES = [
    (events.dedupe_follow_events, ref.CLEAN_EVENTS_SQL),
    (events.current_follows, ref.CURRENT_FOLLOWS_SQL),
    (events.follows_as_of, ref.FOLLOWS_AS_OF_SQL),
    (events.late_follow_events, ref.LATE_EVENTS_SQL),
    (events.export_follow_snapshot, ref.FOLLOW_SNAPSHOT_SQL),
    (events.stream_mutual_pairs, ref.CURRENT_MUTUAL_PAIRS_SQL),
    (events.stream_follower_counts, ref.CURRENT_FOLLOWER_COUNTS_SQL),
    (events.stream_new_follows_hourly, ref.HOURLY_FOLLOWS_SQL),
    (events.stream_new_mutuals_daily, ref.DAILY_NEW_MUTUALS_SQL),
    (events.incremental_adjacency_update, ref.STREAM_ADJACENCY_SQL),
    (events.stream_reach_watch, ref.WATCHED_REACH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_event_query_matches_reference_sql(spark, sf_dir, duck, query, sql):
    assert_same_bag(query(spark, sf_dir), duck, sql)
