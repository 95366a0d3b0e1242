"""Jobs that keep stored graphs and answers current, and scores of users and follows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from amity.operators.followback import score_new_follows
from amity.plans import events, forget, reference_sql as ref
from amity.sources.lines import read_table
from amity.streaming.source import clean
from tests.compare import assert_same_bag


def test_follow_back_scores(spark, sf_dir, duck):
    scored = events.follow_back_prediction(spark, sf_dir)
    assert_same_bag(scored.drop("score"), duck, ref.NEW_FOLLOWS_SQL)
    last = spark.read.parquet(f"{sf_dir}/follow_events.parquet").agg(F.max("event_time")).first()[0]
    later = scored.where(F.col("followed_at").between(F.lit("2026-03-01"), F.lit(last) - F.expr("INTERVAL 7 DAYS"))).toPandas()
    assert later.score.between(0, 1).all()
    assert abs(later.score.mean() - later.returned.mean()) < 0.1
    ranks = later.score.rank().to_numpy()
    hits, n = later.returned.to_numpy(), len(later)
    auc = (ranks[hits].sum() - hits.sum() * (hits.sum() + 1) / 2) / (hits.sum() * (n - hits.sum()))
    assert auc >= 0.7


def test_later_events_do_not_change_earlier_scores(spark, sf_dir):
    clean_events = clean(read_table(spark, sf_dir, "follow_events"))
    context = read_table(spark, sf_dir, "follow_context")
    end = "2026-02-10"

    def scores(known):
        return sorted(score_new_follows(known, context).where(F.col("followed_at") < end).select("event_id", "score").collect())

    whole = scores(clean_events)
    assert len({r.score for r in whole}) > 20
    assert scores(clean_events.where(F.col("event_time") < end)) == whole


def test_lists_lose_only_the_items_that_name_forgotten_users(spark):
    lists = [("01", "2,003,4,3,x"), ("2", "1"), ("3", "1,4"), ("4", None), ("5", "3")]
    users = spark.createDataFrame([(3,)], "id long")
    same, changed = forget.lists_without(spark.createDataFrame(lists, "row_key string, friends string"), users)
    assert sorted(map(tuple, same.collect()), key=str) == [("2", "1"), ("4", None)]
    assert sorted(map(tuple, changed.collect())) == [("01", "2,4,x"), ("5", "")]


def test_a_very_long_list_loses_one_item(spark):
    """A list of 30,000 friends is 270 kB of text, which must not travel with each of its items."""
    friends = [f"{i:08d}" for i in range(30_000)]
    lists = spark.createDataFrame([("1", ",".join(friends)), ("2", "5")], "row_key string, friends string")
    same, changed = forget.lists_without(lists, spark.createDataFrame([(7,)], "id long"))
    assert [tuple(r) for r in same.collect()] == [("2", "5")]
    assert [tuple(r) for r in changed.collect()] == [("1", ",".join(friends[:7] + friends[8:]))]
