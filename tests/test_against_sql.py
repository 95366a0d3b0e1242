"""Every batch query against its reference SQL, run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from amity.plans import graph, reach, reference_sql as ref, samples
from tests.compare import assert_same_bag

CASES = [
    (graph.parse_follow_lines_query, ref.PARSE_FOLLOW_LINES_SQL),
    (graph.parse_pair_lines_query, ref.DROP_MODE_PAIRS_SQL),
    (graph.canonical_pairs, ref.CANONICAL_PAIRS_SQL),
    (graph.symmetrize_pairs, ref.SYMMETRIZED_MUTUAL_PAIRS_SQL),
    (graph.distinct_follows, ref.DISTINCT_FOLLOWS_SQL),
    (graph.one_way_follows, ref.ONE_WAY_FOLLOWS_SQL),
    (graph.build_mutual_pairs, ref.MUTUAL_PAIRS_SQL),
    (graph.build_repeated_pairs, ref.REPEATED_PAIRS_SQL),
    (graph.load_edge_table, ref.EDGE_TABLE_SQL),
    (graph.load_undirected_adjacency, ref.UNDIRECTED_PAIR_ADJACENCY_SQL),
    (graph.load_directed_adjacency, ref.DIRECTED_PAIR_ADJACENCY_SQL),
    (graph.load_directed_adjacency_unsplit, ref.DIRECTED_PAIR_ADJACENCY_SQL),
    (graph.encode_adjacency, ref.ENCODED_MUTUAL_ADJACENCY_SQL),
    (graph.decode_friend_lists, ref.DECODED_FRIEND_LISTS_SQL),
    (graph.lookup_friends, ref.LOOKED_UP_FRIENDS_SQL),
    (graph.asymmetric_friend_entries, ref.ASYMMETRIC_ENTRIES_SQL),
    (graph.friend_counts, ref.FRIEND_COUNTS_SQL),
    (graph.friend_count_histogram, ref.FRIEND_COUNT_HISTOGRAM_SQL),
    (graph.top_friend_counts, ref.TOP_FRIEND_COUNTS_SQL),
    (graph.common_friends, ref.COMMON_FRIENDS_SQL),
    (graph.follower_counts, ref.FOLLOWER_COUNTS_SQL),
    (graph.reciprocity_summary, ref.RECIPROCITY_SUMMARY_SQL),
    (graph.malformed_line_summary, ref.MALFORMED_LINES_SQL),
    (reach.parse_start_lines, ref.START_USERS_SQL),
    (reach.normalize_seen_keys, ref.NORMALIZED_SEEN_KEYS_SQL),
    (reach.count_seen, ref.SEEN_COUNT_SQL),
    (reach.init_seen, ref.START_USERS_SQL),
    (reach.unseen_ids, ref.UNSEEN_START_USERS_SQL),
    (reach.merge_seen, ref.MERGED_SEEN_SQL),
    (reach.expand_one_hop, ref.NEXT_FRONTIER_SQL),
    (reach.walk_frontier, ref.WALK_FRONTIER_SQL),
    (reach.reach_with_hops, ref.REACH_WITH_HOPS_SQL),
    (reach.reach_per_seed, ref.REACH_PER_SEED_SQL),
    (reach.resume_reach, ref.RESUMED_REACH_SQL),
    (reach.reach_count_from_user, ref.REACH_COUNT_SQL),
    (reach.hop_histogram, ref.HOP_HISTOGRAM_SQL),
    (reach.distance_between, ref.DISTANCE_SQL),
    (reach.list_neighbors, ref.NEIGHBORS_SQL),
    (reach.closure_round, ref.CLOSURE_ROUND_SQL),
    (reach.reach_by_closure_chain, ref.CLOSURE_CHAIN_SQL),
    (reach.parse_reach_requests, ref.VALID_REQUESTS_SQL),
    (reach.multi_source_reach, ref.REQUEST_ANSWERS_SQL),
    (samples.sample_follows_keyed, ref.KEYED_SAMPLE_SQL),
    (samples.pick_random_users, ref.RANDOM_PICKS_SQL),
    (graph.triangle_count, ref.TRIANGLES_SQL),
    (graph.follow_skew_report, ref.FOLLOW_SKEW_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}" for q, _ in CASES])
def test_query_matches_reference_sql(spark, sf_dir, duck, query, sql):
    assert_same_bag(query(spark, sf_dir), duck, sql)
