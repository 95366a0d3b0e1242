"""Streaming jobs over the follow-event stream.

Every job reads the events under a path as a stream, keeps what it must
remember in Spark's state store (checkpointed with the query), and writes
its results through ``foreachBatch`` into keyed tables
(:class:`~amity.streaming.keyed.KeyedLog`) whose writes are idempotent per
epoch. Rerunning a job with the same work folder resumes the stream from its
checkpoint and leaves the tables as an uninterrupted run would.

Per-pair state is the maximum of an ordered struct (event_time, ingest_time,
event_id, action): the maximum is the pair's last event whatever order the
events arrive in, and taking it twice changes nothing, so redelivered copies
need no separate deduplication there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.sources.tables import VersionedTable, stored
from amity.streaming.keyed import KeyedLog
from amity.streaming.source import EVENT_SCHEMA, clean, corrupt_reason, last_event, normalized_action, read_events, run

LAST = "struct<event_time:timestamp,ingest_time:timestamp,event_id:bigint,action:string>"
FOLLOW_STATE = f"src_user long, dst_user long, last {LAST}"
PAIR_STATE = f"src long, dst long, fwd {LAST}, rev {LAST}"


# ------------------------------------------------------------ dedupe


def dedupe_events(
    spark: SparkSession,
    events_path: str,
    work: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each event once to the clean events table; quarantine corrupt ones.

    A redelivered event repeats its whole row, so one row per event_id is
    kept. The state store remembers every id, so the result is the same for
    any arrival order and no late event is lost. Corrupt events (no
    dst_user, or an action other than follow/unfollow after trimming and
    lower-casing) go to the quarantine table with a reason. Returns the clean
    events table.
    """
    raw = read_events(spark, events_path, files_per_batch)
    events = raw.dropDuplicates(["event_id"])
    classified = events.withColumn("reason", corrupt_reason()).withColumn("_action", normalized_action())
    clean_table = VersionedTable(spark, f"{work}/events")
    quarantine = VersionedTable(spark, f"{work}/quarantine")

    def on_batch(batch: DataFrame, epoch: int) -> None:
        good = batch.where(F.col("reason").isNull()).withColumn("action", F.col("_action"))
        clean_table.commit(good.select(*[c.split()[0] for c in EVENT_SCHEMA.split(", ")]), step=epoch)
        bad = batch.where(F.col("reason").isNotNull()).drop("_action")
        quarantine.commit(bad, step=epoch)

    run(classified, f"{work}/checkpoint", on_batch, mode="append", stage=f"{work}/staged")
    return clean_table.read_all(EVENT_SCHEMA).drop("step")


def dedupe_batch(events: DataFrame) -> DataFrame:
    """The clean events of a static events table, one row per event_id."""
    return clean(events.dropDuplicates(["event_id"]))


# --------------------------------------------------- current follows


def follow_log(spark: SparkSession, work: str) -> KeyedLog:
    return KeyedLog(spark, f"{work}/follows", ["src_user", "dst_user"], FOLLOW_STATE, F.col("last.action") == "follow")


def current_follows_stream(spark: SparkSession, events_path: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the current-follows table keyed by (src_user, dst_user).

    Each batch upserts the pairs whose last event changed; a pair whose last
    event is an unfollow is deleted from the current view. Returns
    (src_user, dst_user, followed_at).
    """
    log = follow_log(spark, work)
    last = _last_events(read_events(spark, events_path, files_per_batch))
    run(last, f"{work}/checkpoint", lambda b, e: log.write(b, e))
    return current_follows_view(log)


def current_follows_view(log: KeyedLog, upto: int | None = None) -> DataFrame:
    return log.current(upto).select("src_user", "dst_user", F.col("last.event_time").alias("followed_at"))


def follows_as_of(events: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Who followed whom at ``as_of``, from events with event_time <= as_of."""
    ts = F.lit(as_of).cast("timestamp")
    last = clean(events).where(F.col("event_time") <= ts).groupBy("src_user", "dst_user").agg(
        F.max(last_event()).alias("last")
    )
    return last.where(F.col("last.action") == "follow").select(
        "src_user", "dst_user", F.col("last.event_time").alias("followed_at")
    )


def late_events(events: DataFrame, threshold_seconds: int = 7200) -> DataFrame:
    """Clean events that arrived more than ``threshold_seconds`` after they happened."""
    delay = F.floor((F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(1_000_000)).cast("long")
    return (
        dedupe_batch(events)
        .withColumn("delay_seconds", delay)
        .where((F.unix_micros("ingest_time") - F.unix_micros("event_time")) > F.lit(threshold_seconds * 1_000_000))
        .select("event_id", "src_user", "dst_user", "event_time", "ingest_time", "delay_seconds")
    )


# ------------------------------------------------------ follower counts

COUNTS = "id long, followers long, following long, loops long"


def follower_counts_stream(spark: SparkSession, events_path: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep each user's current follower and following counts.

    Each batch stores the last events of the pairs it changed and counts
    anew for the users in them only.
    """
    follows = follow_log(spark, work)
    counts = KeyedLog(spark, f"{work}/counts", ["id"], COUNTS, F.col("followers") + F.col("following") + F.col("loops") > 0)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        follows.write(batch, epoch)
        touched = _ends(follows.changes.read(epoch, FOLLOW_STATE), "src_user", "dst_user")
        loop = (F.col("src_user") == F.col("dst_user")).cast("long")
        one, none = 1 - loop, F.lit(0).cast("long")
        per_end = F.array(
            F.struct(F.col("dst_user").alias("id"), one.alias("followers"), none.alias("following"), loop.alias("loops")),
            F.struct(F.col("src_user").alias("id"), none.alias("followers"), one.alias("following"), none.alias("loops")),
        )
        now = follows.current(epoch).select(F.inline(per_end)).join(touched, "id", "left_semi")
        sums = now.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("followers", "following", "loops")])
        counts.write(touched.distinct().join(sums, "id", "left").fillna(0), epoch)

    run(_last_events(read_events(spark, events_path, files_per_batch)), f"{work}/checkpoint", on_batch)
    return counts.current().select("id", "followers", "following")


def _last_events(events: DataFrame) -> DataFrame:
    """The last event of each ordered pair."""
    return clean(events).groupBy("src_user", "dst_user").agg(F.max(last_event()).alias("last"))


def _ends(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Both users (id) of each pair, repeats and all."""
    return pairs.select(F.explode(F.array(a, b)).alias("id"))


# --------------------------------------------------------- mutual pairs


def pair_state(events: DataFrame) -> DataFrame:
    """Per unordered pair (src <= dst): the last event of each direction."""
    a = F.least("src_user", "dst_user")
    b = F.greatest("src_user", "dst_user")
    return events.groupBy(a.alias("src"), b.alias("dst")).agg(
        F.max(F.when(F.col("src_user") == a, last_event())).alias("fwd"),
        F.max(F.when(F.col("src_user") == b, last_event())).alias("rev"),
    )


def is_mutual() -> Column:
    """Both directions' last events are follows."""
    return (F.col("fwd.action") == "follow") & (F.col("rev.action") == "follow")


def pair_log(spark: SparkSession, work: str) -> KeyedLog:
    return KeyedLog(spark, f"{work}/pairs", ["src", "dst"], PAIR_STATE, is_mutual())


def mutual_view(log: KeyedLog, upto: int | None = None) -> DataFrame:
    return log.current(upto).select("src", "dst", F.greatest("fwd.event_time", "rev.event_time").alias("since"))


def mutual_pairs_stream(spark: SparkSession, events_path: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the current mutual pairs (src, dst, since) as events arrive."""
    log = pair_log(spark, work)
    run(pair_state(clean(read_events(spark, events_path, files_per_batch))), f"{work}/checkpoint", lambda b, e: log.write(b, e))
    return mutual_view(log)


def _friend_entries(pairs: DataFrame) -> DataFrame:
    """Both orientations (id, friend) of mutual pairs; a self-pair once."""
    up, down = F.struct(F.col("src").alias("id"), F.col("dst").alias("friend")), F.struct(F.col("dst").alias("id"), F.col("src").alias("friend"))
    return pairs.select(F.inline(F.array_distinct(F.array(up, down))))


LISTS = "id long, friends array<long>"


def adjacency_stream(spark: SparkSession, events_path: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep a mutual-friend adjacency table, rewriting only rows that changed.

    A user's list holds its mutual friends, ascending, and itself if it has a
    self-pair; users left with no friend have no row. Each batch stores the
    pairs it changed, lists the friends of the users in them anew, and writes
    the lists that differ from the stored ones.
    """
    pairs = pair_log(spark, work)
    lists = KeyedLog(spark, f"{work}/lists", ["id"], LISTS, F.size("friends") > 0)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        pairs.write(batch, epoch)
        touched = _ends(pairs.changes.read(epoch, PAIR_STATE), "src", "dst")
        now = _friend_entries(mutual_view(pairs, epoch)).join(touched, "id", "left_semi")
        new = now.groupBy("id").agg(F.sort_array(F.collect_list("friend")).alias("friends"))
        nobody = F.array().cast("array<long>")
        rows = touched.distinct().join(new, "id", "left").select("id", F.coalesce("friends", nobody).alias("friends"))
        stored_lists = lists.current(epoch - 1).withColumnRenamed("friends", "before")
        changed = rows.join(stored_lists, "id", "left").where(F.col("friends") != F.coalesce("before", nobody))
        lists.write(changed.select("id", "friends"), epoch)

    run(pair_state(clean(read_events(spark, events_path, files_per_batch))), f"{work}/checkpoint", on_batch)
    return lists.current()


def reach_watch_stream(
    spark: SparkSession, events_path: str, requests: DataFrame, work: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the reach of each request's source current as mutual pairs change.

    ``requests`` holds (request_id, source, hops). A pair that became or
    ceased to be mutual can alter the reach of a source only if one of its
    users is less than ``hops`` steps away. One search from all these users
    finds such sources; only they are answered anew, and all answers are
    stored as a new version. Requests that came since the last run are
    answered even without new events.
    """
    from amity.operators.traversal import reach, reach_counts

    pairs = pair_log(spark, work)
    answers = VersionedTable(spark, f"{work}/answers")
    reqs = requests.select("request_id", "source", "hops")
    schema = "request_id long, source long, hops int, reached long"

    def friendships(epoch: int | None = None) -> DataFrame:
        entries = _friend_entries(mutual_view(pairs, epoch)).where("id <> friend")
        return entries.select(F.col("id").alias("src"), F.col("friend").alias("dst"))

    def answer(reqs: DataFrame, epoch: int | None = None) -> DataFrame:
        seeds = reqs.select(F.col("source").alias("seed"), "hops")
        per_hop = reach_counts(friendships(epoch), seeds).withColumnRenamed("users", "n")
        joined = reqs.join(per_hop, reqs["source"] == per_hop["seed"], "left").where(
            F.col("hop").isNull() | (F.col("hop") <= F.col("hops"))
        )
        return joined.groupBy("request_id", "source", "hops").agg(
            F.coalesce(F.sum("n"), F.lit(1)).cast("long").alias("reached")
        )

    def touched_requests(flipped: DataFrame, epoch: int) -> DataFrame:
        turned = flipped.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        graph = friendships(epoch).unionByName(flipped).unionByName(turned)
        users = flipped.select(F.explode(F.array("src", "dst")).alias("id"))
        deepest = reqs.agg(F.max("hops")).first()[0] or 0
        near = reach(graph, users, max(deepest - 1, 0)).withColumnRenamed("id", "source")
        return reqs.join(near, "source").where("hop < hops").select(reqs.columns)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        before = pairs.current(epoch - 1).select("src", "dst")
        pairs.write(batch, epoch)
        changed = pairs.changes.read(epoch, PAIR_STATE).select("src", "dst", is_mutual().alias("now"))
        was = changed.join(before.withColumn("before", F.lit(True)), ["src", "dst"], "left")
        flipped = was.where(F.coalesce("now", F.lit(False)) != F.coalesce("before", F.lit(False)))
        if answers.last_step() is None:
            answers.commit(answer(reqs, epoch))
            return
        flipped = stored(flipped.select("src", "dst"), "flipped-pairs")
        if not flipped.isEmpty():
            altered = stored(touched_requests(flipped, epoch), "altered-requests")
            known = answers.read(schema=schema).join(altered, "request_id", "left_anti")
            answers.commit(known.unionByName(answer(altered, epoch)))

    run(pair_state(clean(read_events(spark, events_path, files_per_batch))), f"{work}/checkpoint", on_batch)
    known = answers.read(schema=schema)
    unanswered = reqs.join(known.select("request_id"), "request_id", "left_anti")
    if answers.last_step() is None or not unanswered.isEmpty():
        answers.commit(known.unionByName(answer(unanswered)))
    return answers.read().join(reqs.select("request_id"), "request_id", "left_semi")


# --------------------------------------------------- new mutuals per day

NEW_MUTUALS = "src long, dst long, days array<date>"


def new_mutual_days(history: Column) -> Column:
    """The UTC day of each event that turns a pair mutual, from the pair's events in any order.

    Events are structs (event_time, ingest_time, event_id, up, follows), with
    ``up`` for the smaller id following or unfollowing the larger.
    """

    def after(state: Column, event: Column) -> Column:
        up = F.when(event["up"], event["follows"]).otherwise(state["up"])
        down = F.when(event["up"], state["down"]).otherwise(event["follows"])
        day = F.date_from_unix_date(F.floor(F.unix_micros(event["event_time"]) / 86_400_000_000).cast("int"))
        turned = up & down & ~(state["up"] & state["down"])
        days = F.when(turned, F.array_append(state["days"], day)).otherwise(state["days"])
        return F.struct(up.alias("up"), down.alias("down"), days.alias("days")).cast(state_type)

    state_type = "struct<up:boolean,down:boolean,days:array<date>>"
    start = F.struct(F.lit(False).alias("up"), F.lit(False).alias("down"), F.array().cast("array<date>").alias("days"))
    return F.aggregate(F.array_sort(history), start.cast(state_type), after, lambda state: state["days"])


def new_mutuals_stream(
    spark: SparkSession,
    events_path: str,
    work: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count per UTC day the events that turn a pair mutual: (day, new_mutuals, pairs).

    The state store keeps each pair's events as a set. A late or redelivered
    event just lands in its place, and the pair's days are worked out anew
    from all of them, which is exact for any arrival order.
    """
    log = KeyedLog(spark, f"{work}/transitions", ["src", "dst"], NEW_MUTUALS)
    events = clean(read_events(spark, events_path, files_per_batch)).where(F.col("src_user") != F.col("dst_user"))
    up, follows = F.col("src_user") < F.col("dst_user"), F.col("action") == "follow"
    event = F.struct("event_time", "ingest_time", "event_id", up.alias("up"), follows.alias("follows"))
    pairs = events.groupBy(F.least("src_user", "dst_user").alias("src"), F.greatest("src_user", "dst_user").alias("dst"))
    days = pairs.agg(F.collect_set(event).alias("history")).select("src", "dst", new_mutual_days(F.col("history")).alias("days"))
    run(days, f"{work}/checkpoint", lambda b, e: log.write(b, e))
    return daily_new_mutuals(log.current())


def daily_new_mutuals(transitions: DataFrame) -> DataFrame:
    per_event = transitions.select("src", "dst", F.explode("days").alias("day"))
    return per_event.groupBy("day").agg(
        F.count(F.lit(1)).alias("new_mutuals"), F.count_distinct("src", "dst").alias("pairs")
    )


# ------------------------------------------------------ hourly follows

HOURLY = "dst_user long, window_start timestamp, follows long, followers long"


def hourly_follows(events: DataFrame) -> DataFrame:
    """Follow events and distinct followers per followed user and UTC hour.

    Written for streams and tables alike: a first aggregation per (user,
    hour, follower) and a second per (user, hour), so the distinct count
    needs no distinct aggregate, which streams do not support.
    """
    follows = events.where(F.col("action") == "follow")
    per_src = follows.groupBy("dst_user", F.window("event_time", "1 hour").alias("w"), "src_user").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_src.groupBy("dst_user", "w").agg(
        F.sum("n").alias("follows"), F.count(F.lit(1)).alias("followers")
    ).select("dst_user", F.col("w.start").alias("window_start"), F.col("follows").cast("long"), F.col("followers").cast("long"))


def hourly_follows_stream(
    spark: SparkSession, events_path: str, work: str, lateness: str = "5 days", files_per_batch: int | None = None
) -> DataFrame:
    """Hourly follow counts, each window written once it can no longer change.

    The watermark trails the latest event time by ``lateness``; events up to
    that late still count in their own window. Windows still open when the
    input ends are not written; for a bounded input the returned result adds
    them, computed from the same events, so it covers every window.
    """
    stream = clean(read_events(spark, events_path, files_per_batch))
    deduped = stream.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["event_id"])
    closed = VersionedTable(spark, f"{work}/hourly")
    run(hourly_follows(deduped), f"{work}/checkpoint", lambda b, e: closed.commit(b, step=e), mode="append")
    done = closed.read_all(HOURLY).drop("step")
    events = spark.read.schema(EVENT_SCHEMA).parquet(events_path)
    # Windows close in order, so all that come after the last one stored are still open.
    last_closed = done.agg(F.max("window_start")).first()[0]
    if last_closed is None:
        return done.unionByName(hourly_follows(dedupe_batch(events)))
    open_since = F.lit(last_closed) + F.expr("INTERVAL 1 HOUR")
    return done.unionByName(hourly_follows(dedupe_batch(events.where(F.col("event_time") >= open_since))))


# --------------------------------------------------- distinct followers


def distinct_followers_stream(
    spark: SparkSession, events_path: str, work: str, lg_k: int = 14, files_per_batch: int | None = None
) -> DataFrame:
    """Estimate each user's distinct followers with a mergeable HLL sketch.

    The state store keeps one sketch per followed user; each batch upserts
    the sketches it changed. With 2^14 registers the standard error is
    about 0.8%.
    """
    log = KeyedLog(spark, f"{work}/sketches", ["dst_user"], "dst_user long, sketch binary")
    follows = clean(read_events(spark, events_path, files_per_batch)).where(F.col("action") == "follow")
    sketches = follows.groupBy("dst_user").agg(F.hll_sketch_agg("src_user", lg_k).alias("sketch"))
    run(sketches, f"{work}/checkpoint", lambda b, e: log.write(b, e))
    return log.current().select("dst_user", F.hll_sketch_estimate("sketch").cast("double").alias("followers"))
