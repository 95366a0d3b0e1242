"""Will a new follow be returned? Estimates from how earlier ones went.

A new follow is the first between two users, in either direction. It counts
as returned if the other user follows back within a week. The chance of that
is the share of returned follows among earlier ones made on the same surface
by users who shared as many groups, so it uses only what is known when the
follow is made.

Both directions of a pair meet in one aggregation with a partial sum in each
task; nothing else of the history is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.sources.tables import stored
from amity.streaming.source import last_event, normalized_action

RETURN_DAYS = 7
# Follows from users who share this many groups or more are one class.
MANY_GROUPS = 5
# Each class starts with this many follows of average luck.
PRIOR_FOLLOWS = 20


def new_follows(events: DataFrame) -> DataFrame:
    """(event_id, src_user, dst_user, followed_at, returned, open) of each new follow.

    ``events`` are clean events, where repeats make no difference. ``open``
    tells that the follow stands today and is not returned today.
    """
    a, b = F.least("src_user", "dst_user"), F.greatest("src_user", "dst_user")
    upward = F.col("src_user") == F.col("a")
    follow = F.when(F.col("action") == "follow", F.struct("event_time", "ingest_time", "event_id"))
    pairs = (
        events.where(F.col("src_user") != F.col("dst_user"))
        .withColumns({"a": a, "b": b})
        .groupBy("a", "b")
        .agg(
            F.min(F.when(upward, follow)).alias("first_up"),
            F.min(F.when(~upward, follow)).alias("first_down"),
            F.max(F.when(upward, last_event())).alias("last_up"),
            F.max(F.when(~upward, last_event())).alias("last_down"),
        )
        .where("first_up IS NOT NULL OR first_down IS NOT NULL")
    )
    up = F.coalesce(F.col("first_up") < F.col("first_down"), F.col("first_down").isNull())

    def of_either(name: str, other: str) -> Column:
        return F.when(up, F.col(name)).otherwise(F.col(other))

    turned = pairs.select(
        of_either("a", "b").alias("src_user"),
        of_either("b", "a").alias("dst_user"),
        of_either("first_up", "first_down").alias("made"),
        of_either("first_down", "first_up").alias("back"),
        of_either("last_up", "last_down").alias("own_last"),
        of_either("last_down", "last_up").alias("other_last"),
    )
    in_time = F.col("back.event_time") <= F.col("made.event_time") + F.expr(f"INTERVAL {RETURN_DAYS} DAYS")
    follows_now = F.col("own_last.action") == "follow"
    followed_now = F.coalesce(F.col("other_last.action") == "follow", F.lit(False))
    return turned.select(
        F.col("made.event_id").alias("event_id"),
        "src_user",
        "dst_user",
        F.col("made.event_time").alias("followed_at"),
        F.coalesce(in_time, F.lit(False)).alias("returned"),
        (follows_now & ~followed_now).alias("open"),
    )


def score_new_follows(events: DataFrame, context: DataFrame, cutoff: str = "2026-03-01 00:00:00") -> DataFrame:
    """:func:`new_follows` with ``score``, the estimated chance of a return within a week.

    ``context`` has (event_id, surface, shared_groups) for most follows;
    missing values are a class of their own. A follow's score rests on those
    whose week was over when its day began, or ``cutoff``'s day if that is
    earlier, so later events never change it.
    """
    known = context.select(
        "event_id",
        F.coalesce(normalized_action("surface"), F.lit("")).alias("surface"),
        F.coalesce(F.when(F.col("shared_groups") > MANY_GROUPS, MANY_GROUPS).otherwise(F.col("shared_groups")), F.lit(-1)).alias("groups"),
    )
    made = F.least(F.to_date("followed_at"), F.to_date(F.lit(cutoff))).alias("day")
    classed = stored(
        new_follows(events).join(known, "event_id", "left").fillna({"surface": "", "groups": -1}).select("*", made), "new-follows"
    )
    chances = stored(_running_chances(classed), "return-chances")
    return classed.join(chances, ["surface", "groups", "day"]).select(
        "event_id", "src_user", "dst_user", "followed_at", "returned", "open", F.col("chance").alias("score")
    )


def _running_chances(follows: DataFrame) -> DataFrame:
    """(surface, groups, day, chance) as known when each day with follows began.

    Follows are first added up by class and day, so the running sums have one
    row for each of these and not one for each follow.
    """
    asked = follows.select("surface", "groups", "day", F.lit(0).alias("n"), F.lit(0).alias("hits"))
    over = F.date_add(F.to_date("followed_at"), RETURN_DAYS + 1).alias("day")
    learned = follows.select("surface", "groups", over, F.lit(1).alias("n"), F.col("returned").cast("int").alias("hits"))
    daily = stored(asked.unionByName(learned).groupBy("surface", "groups", "day").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")), "returns-by-day")
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    overall = daily.groupBy("day").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).select(
        "day", F.coalesce(F.try_divide(F.sum("hits").over(until), F.sum("n").over(until)), F.lit(0.5)).alias("average")
    )
    own = until.partitionBy("surface", "groups")
    hits, n = F.sum("hits").over(own), F.sum("n").over(own)
    running = daily.select("surface", "groups", "day", hits.alias("hits"), n.alias("n"))
    chance = (F.col("hits") + PRIOR_FOLLOWS * F.col("average")) / (F.col("n") + PRIOR_FOLLOWS)
    return running.join(overall, "day").select("surface", "groups", "day", chance.alias("chance"))
