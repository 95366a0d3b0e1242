"""Reach jobs: visited sets, frontiers, lookup and closure traversals.

Lookup traversals follow stored friend lists (their direction) or the
mutual-friendship graph of follow lines (both ways). Every multi-step job
saves its steps in a versioned table under the session's shared work root,
or under a folder the caller names, and resumes from the last saved step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.operators import traversal
from amity.operators.edges import neighbors, undirected_graph
from amity.plans import inputs
from amity.sources import sinks
from amity.sources.lines import normalize_seen_keys as normalize_keys
from amity.sources.lines import parse_reach_requests as parse_requests
from amity.sources.lines import read_table, seen_ids
from amity.sources.tables import VersionedTable, check_same_job, new_folder


def _seen(spark: SparkSession, folder: str) -> DataFrame:
    return seen_ids(read_table(spark, folder, "seen_keys"))


def parse_start_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """The set of start users in the start-user files; malformed lines are quarantined."""
    parsed = inputs.parse_start_lines(read_table(spark, folder, "start_lines"))
    return inputs.quarantined(parsed, "start-lines", quarantine).select("id").distinct()


def normalize_seen_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The visited store as one row per user, saved as a new version, read back."""
    table = VersionedTable(spark, new_folder(spark, "seen-normalized"))
    table.commit(normalize_keys(read_table(spark, folder, "seen_keys")))
    return table.read()


def count_seen(spark: SparkSession, folder: str) -> DataFrame:
    """The number of distinct users in the visited store."""
    return traversal.count_seen(_seen(spark, folder))


def init_seen(spark: SparkSession, folder: str) -> DataFrame:
    """A fresh visited set of exactly the start users, stored and read back."""
    table = VersionedTable(spark, new_folder(spark, "seen"))
    sinks.replace_seen(spark, table, traversal.init_seen(inputs.start_users(spark, folder)))
    return table.read()


def unseen_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Start users not yet in the visited set."""
    return traversal.unseen(inputs.start_users(spark, folder), _seen(spark, folder))


def merge_seen(spark: SparkSession, folder: str) -> DataFrame:
    """The visited set merged with the start users, saved as a new version."""
    table = VersionedTable(spark, new_folder(spark, "seen"))
    table.commit(_seen(spark, folder))
    merged = traversal.merge_seen(table.read(), inputs.start_users(spark, folder))
    table.commit(merged)
    return table.read()


def expand_one_hop_job(spark: SparkSession, lists_path: str, frontier_path: str, output: str, seen_table: str) -> DataFrame:
    """One lookup hop from a frontier file over the friend lists stored at ``lists_path``.

    Writes the next frontier as one id per line to a version folder under
    ``output`` and adds its users to the visited set in ``seen_table``, as a
    new version. A rerun finishes what a stopped run left out and gives the
    same frontier and visited set. Returns the next frontier.
    """
    check_same_job(spark, output, "expand-one-hop", lists_path, frontier_path)
    frontier = inputs.parse_start_lines(inputs.load_lines(spark, frontier_path)).rows.select("id")
    found = VersionedTable(spark, output)
    if found.last_step() is None:
        ids = traversal.expand_frontier(inputs.edges_of_lists(spark.read.parquet(lists_path)), frontier)
        found.commit(ids.select(F.col("id").cast("string").alias("value")), step=0, fmt="text")
    nxt = sinks.read_ids_text(spark, found.folder(0))
    seen = VersionedTable(spark, seen_table)
    seen.commit(traversal.merge_seen(seen.read(schema="id long"), nxt))
    return nxt


def expand_one_hop(spark: SparkSession, folder: str) -> DataFrame:
    """The next frontier from the start users over the stored friend lists."""
    out = new_folder(spark, "next-frontier")
    VersionedTable(spark, out + ".seen").commit(_seen(spark, folder))
    lists, starts = f"{folder}/friend_lists.parquet", f"{folder}/start_lines.parquet"
    return expand_one_hop_job(spark, lists, starts, out, out + ".seen")


def walk_frontier(spark: SparkSession, folder: str, hops: int = 3) -> DataFrame:
    """Ends of walks of exactly ``hops`` steps from the start users.

    Each hop's frontier is written as a frontier file, one id per line.
    """
    return traversal.walk_frontier(
        inputs.list_edges(spark, folder), inputs.start_users(spark, folder), hops, as_text=True
    )


def reach_with_hops(spark: SparkSession, folder: str, hops: int = 3) -> DataFrame:
    """Users within ``hops`` list steps of any start user, with the least step."""
    return traversal.reach(inputs.list_edges(spark, folder), inputs.start_users(spark, folder), hops)


def reach_per_seed(spark: SparkSession, folder: str, hops: int = 3) -> DataFrame:
    """For each start user on its own, the users within ``hops`` list steps."""
    seeds = inputs.start_users(spark, folder).select(F.col("id").alias("seed"), F.lit(hops).alias("hops"))
    found = traversal.reach_counts(inputs.list_edges(spark, folder), seeds)
    return found.groupBy("seed").agg(F.sum("users").alias("reached"))


def resume_reach(spark: SparkSession, folder: str, hops: int = 2, store: str | None = None) -> DataFrame:
    """The visited set after ``hops`` more unpruned hops from a saved frontier.

    The saved visited set and frontier come from the visited store and the
    start-user files. Each hop's frontier and the growing visited set are
    saved as steps, so a rerun with the same ``store`` resumes.
    """
    root = store or new_folder(spark, "resume")
    frontiers = VersionedTable(spark, root + "/frontier")
    seen = VersionedTable(spark, root + "/seen")
    if seen.last_step() is None:
        seen.commit(traversal.merge_seen(_seen(spark, folder), inputs.start_users(spark, folder)), step=0)
    traversal.walk_frontier(inputs.list_edges(spark, folder), inputs.start_users(spark, folder), hops, frontiers)
    for hop in range(1, hops + 1):
        if seen.folder(hop) is None:
            seen.commit(traversal.merge_seen(seen.read(hop - 1), frontiers.read(hop, "id long")), step=hop)
    return seen.read(hops)


# ------------------------------------------------- mutual-friendship reach


def reach_count_from_user_job(
    spark: SparkSession, lines_path: str, source: int, hops: int, work: str
) -> DataFrame:
    """Count users within ``hops`` mutual friendships of ``source``.

    Writes the adjacency table, the malformed lines, each hop's new ids and
    the visited set after ``hops`` hops (version ``hops`` of ``work/seen``)
    under ``work``; a rerun with the
    same ``work`` restarts after the last completed hop and gives the same
    count.
    """
    from amity.operators.adjacency import adjacency_undirected
    from amity.operators.edges import mutual_edges, undirected_graph
    from amity.sources.lines import parse_follow_lines

    check_same_job(spark, work, "reach-count", lines_path, source)
    parsed = parse_follow_lines(inputs.load_lines(spark, lines_path))
    graph_table = VersionedTable(spark, work + "/graph")
    if graph_table.last_step() is None:
        # The mutual pairs are computed once; the graph and the adjacency
        # table are both derived from the stored copy.
        pairs_table = VersionedTable(spark, work + "/mutual")
        if pairs_table.last_step() is None:
            pairs_table.commit(mutual_edges(parsed.rows), step=0)
        mutual = pairs_table.read(0, "src long, dst long")
        sinks.write_adjacency_table(adjacency_undirected(mutual), VersionedTable(spark, work + "/adjacency"))
        VersionedTable(spark, work + "/quarantine").commit(parsed.rejects, step=0)
        graph_table.commit(undirected_graph(mutual), step=0)
    graph = graph_table.read(0)
    seeds = spark.createDataFrame([(int(source),)], "id long")
    found = traversal.reach(graph, seeds, hops, VersionedTable(spark, work + "/visited"), edges_are_stored=True)
    # The visited set after k hops is stored as version k of the seen table.
    seen = VersionedTable(spark, work + "/seen")
    seen.commit(found.select("id"), step=hops)
    return traversal.count_seen(seen.read(hops, "id long")).select(F.col("seen").alias("reached"))


def reach_count_from_user(spark: SparkSession, folder: str, source: int = 41, hops: int = 3) -> DataFrame:
    """Users within ``hops`` mutual friendships of ``source``, source included."""
    return reach_count_from_user_job(spark, f"{folder}/follow_lines.parquet", source, hops, new_folder(spark, "reach"))


def hop_histogram(spark: SparkSession, folder: str, source: int = 41, hops: int = 6) -> DataFrame:
    """Users first reached at each hop from ``source`` and the running total."""
    return traversal.hop_counts(inputs.friendship_graph(spark, folder), source, hops)


def distance_between(spark: SparkSession, folder: str, a: int = 41, b: int = 12, limit: int = 6) -> DataFrame:
    """Mutual-friendship hops between two users, null beyond ``limit``."""
    hops = traversal.distance(inputs.friendship_graph(spark, folder), a, b, limit)
    return spark.createDataFrame([(int(a), int(b), hops)], "a long, b long, hops int")


def list_neighbors_job(spark: SparkSession, lines_path: str, output: str, source: int) -> DataFrame:
    """Write the distinct users paired with ``source`` as one id per line."""
    from amity.sources.lines import parse_pair_lines

    pairs = parse_pair_lines(inputs.load_lines(spark, lines_path), "drop").rows.select("src", "dst")
    sinks.write_lines(neighbors(pairs, source), output)
    return sinks.read_ids_text(spark, output)


def list_neighbors(spark: SparkSession, folder: str, source: int = 12) -> DataFrame:
    """Distinct users paired with ``source`` in the pair lines."""
    return list_neighbors_job(spark, f"{folder}/pair_lines.parquet", new_folder(spark, "neighbors"), source)


def closure_round_job(spark: SparkSession, lines_path: str, output: str, source: int) -> DataFrame:
    """Write one closure round from ``source`` over pair lines as text pairs."""
    from amity.sources.lines import parse_pair_lines

    pairs = parse_pair_lines(inputs.load_lines(spark, lines_path), "drop").rows.select("src", "dst")
    sinks.write_pairs(traversal.closure_step(pairs, source), output)
    return sinks.read_pairs_text(spark, output)


def closure_round(spark: SparkSession, folder: str, source: int = 12) -> DataFrame:
    """One closure round from ``source`` over the pair lines, as a bag of pairs."""
    return closure_round_job(spark, f"{folder}/pair_lines.parquet", new_folder(spark, "closure"), source)


def reach_by_closure_chain_job(spark: SparkSession, lines_path: str, source: int, rounds: int, work: str) -> DataFrame:
    """Closure rounds from ``source`` over mutual pairs in both orientations.

    Writes the symmetric pairs as text, each round's pairs as a new text
    folder read by the next round, and the final neighbour list as text
    lines, all under ``work``. A rerun with the same ``work`` restarts after
    the last completed round.
    """
    from amity.operators.edges import mutual_edges, symmetrize
    from amity.sources.lines import parse_follow_lines

    check_same_job(spark, work, "closure-chain", lines_path, source)
    rounds_table = VersionedTable(spark, work + "/rounds")
    if rounds_table.last_step() is None:
        sym = symmetrize(mutual_edges(parse_follow_lines(inputs.load_lines(spark, lines_path)).rows))
        rounds_table.commit(_as_pair_text(sym), step=0, fmt="text")
    for r in range(rounds_table.last_step() + 1, rounds + 1):
        previous = sinks.read_pairs_text(spark, rounds_table.folder(r - 1))
        rounds_table.commit(_as_pair_text(traversal.closure_step(previous, source)), step=r, fmt="text")
    final = sinks.read_pairs_text(spark, rounds_table.folder(rounds))
    out = VersionedTable(spark, work + "/neighbors")
    out.commit(neighbors(final, source).select(F.col("id").cast("string").alias("value")), step=rounds, fmt="text")
    return sinks.read_ids_text(spark, out.folder(rounds))


def _as_pair_text(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.concat_ws("\t", F.col("src").cast("string"), F.col("dst").cast("string")).alias("value"))


def reach_by_closure_chain(spark: SparkSession, folder: str, source: int = 41, rounds: int = 2) -> DataFrame:
    """Neighbours of ``source`` after ``rounds`` closure rounds over mutual pairs."""
    return reach_by_closure_chain_job(
        spark, f"{folder}/follow_lines.parquet", source, rounds, new_folder(spark, "closure-chain")
    )


def parse_reach_requests(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Valid reach requests with normalized source, hops and method; the rest is quarantined."""
    return inputs.quarantined(parse_requests(read_table(spark, folder, "reach_requests")), "requests", quarantine)


def answer_requests(graph: DataFrame, mutual: DataFrame, requests: DataFrame, store: str | None = None) -> DataFrame:
    """Answer reach requests (request_id, source, hops, method) on one graph.

    Distinct sources are searched together, each to the depth its requests
    need (hops, or hops + 1 for the closure method), in one multi-source
    traversal; each request then sums its source's per-hop counts.
    """
    depth = F.when(F.col("method") == "closure", F.col("hops") + 1).otherwise(F.col("hops"))
    seeds = requests.select(F.col("source").alias("seed"), depth.alias("hops"))
    per_hop = traversal.reach_counts(graph, seeds, store).withColumnRenamed("users", "n")
    loops = mutual.where(F.col("src") == F.col("dst")).select(F.col("src").alias("seed"), F.lit(1).alias("loop"))
    joined = requests.join(per_hop, per_hop["seed"] == requests["source"], "left").where(
        F.col("hop").isNull() | (F.col("hop") <= depth)
    )
    counted = joined.groupBy("request_id", "source", "hops", "method").agg(
        F.sum(F.when(F.col("hop").isNull(), 0).when((F.col("method") == "closure") & (F.col("hop") == 0), 0).otherwise(F.col("n"))).alias("n")
    )
    with_loops = counted.join(loops, counted["source"] == loops["seed"], "left")
    reached = F.col("n") + F.when(F.col("method") == "closure", F.coalesce("loop", F.lit(0))).otherwise(0)
    return with_loops.select("request_id", "source", "hops", "method", reached.cast("long").alias("reached"))


def multi_source_reach_job(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Answer every valid queued request and store the answers by request_id.

    Invalid requests are written to a quarantine table with the reason.
    Requests without a stored answer are saved as a batch and answered
    together, on the follow files as they are then; a rerun first finishes a
    batch that was stopped, then takes the requests that came since. Answers
    once given stay.
    """
    from amity.sources.lines import parse_reach_requests as parse

    check_same_job(spark, work, "multi-source-reach", folder)
    parsed = parse(read_table(spark, folder, "reach_requests"))
    answers = VersionedTable(spark, work + "/answers")
    batches = VersionedTable(spark, work + "/batches")
    rejected = VersionedTable(spark, work + "/quarantine")
    request = "request_id long, source long, hops int, method string"
    known = rejected.read_all("request_id long").select("request_id")
    new_rejects = parsed.rejects.join(known, "request_id", "left_anti").select(parsed.rejects.columns)
    if rejected.last_step() is None or not new_rejects.isEmpty():
        rejected.commit(new_rejects)

    def answer(batch: int) -> None:
        pairs_table = VersionedTable(spark, work + "/mutual")
        if pairs_table.folder(batch) is None:
            pairs_table.commit(inputs.mutual_pairs(spark, folder), step=batch)
        mutual = pairs_table.read(batch, "src long, dst long")
        found = answer_requests(undirected_graph(mutual), mutual, batches.read(batch, request), f"{work}/search-{batch}")
        answers.commit(found, step=batch)

    last = batches.last_step()
    if last is not None and last not in answers.steps():
        answer(last)
    open_requests = parsed.rows.select("request_id", "source", "hops", "method").join(
        batches.read_all(request).select("request_id"), "request_id", "left_anti"
    )
    if not open_requests.isEmpty():
        answer(batches.commit(open_requests))
    return answers.read_all(f"{request}, reached long").drop("step")


def multi_source_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to every valid queued reach request, by its method."""
    return multi_source_reach_job(spark, folder, new_folder(spark, "requests"))
