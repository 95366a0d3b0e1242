"""Per-user statistics of the mutual-friendship graph.

Counts are aggregations keyed by user with map-side partial aggregation, so
a popular user's millions of rows collapse in every task before the shuffle.
Pair statistics (shared friends, suggestions) expand only the smaller side
of each pair, so no popular user's neighbourhood is ever squared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.operators.edges import LEAST_TASKS, dealt_by, undirected_graph
from amity.sources.tables import stored

# Paths between friends of a user that one task counts together.
PATHS_PER_TASK = 2_000_000


def friend_counts(mutual: DataFrame) -> DataFrame:
    """(id, friends, self_pair) for every user in a mutual pair.

    ``mutual`` holds distinct pairs src <= dst. A self-pair is not a friend.
    """
    ends = mutual.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("id"), F.col("dst").alias("other")),
                F.struct(F.col("dst").alias("id"), F.col("src").alias("other")),
            )
        )
    )
    return ends.groupBy("id").agg(
        (F.count_if(F.col("other") != F.col("id"))).cast("long").alias("friends"),
        F.bool_or(F.col("other") == F.col("id")).alias("self_pair"),
    )


def friend_count_histogram(counts: DataFrame) -> DataFrame:
    """(friends, users): how many users have each number of friends."""
    return counts.groupBy("friends").agg(F.count(F.lit(1)).alias("users"))


def top_friend_counts(counts: DataFrame, n: int = 10) -> DataFrame:
    """(rank, id, friends) for the n users with most friends, ties by smaller id.

    ``limit`` after ``orderBy`` plans as a distributed top-k; only n rows are
    ranked afterwards.
    """
    top = counts.orderBy(F.col("friends").desc(), F.col("id").asc()).limit(n)
    w = Window.orderBy(F.col("friends").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "friends")


PERCENTILES = [0.5, 0.9, 0.99, 0.999]


def friend_count_percentiles(counts: DataFrame, qs: list[float] = PERCENTILES, accuracy: int = 10000) -> DataFrame:
    """(q, value, max): approximate percentiles of friends, exact maximum.

    ``percentile_approx`` keeps a mergeable quantile summary per task; its
    rank error is at most N / accuracy.
    """
    agg = counts.agg(
        F.percentile_approx("friends", qs, accuracy).alias("_values"), F.max("friends").alias("max")
    )
    return agg.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_values").alias("value"))),
        F.col("max"),
    ).select(F.col("q").cast("double"), F.col("value").cast("long"), F.col("max").cast("long"))


def common_friends(mutual: DataFrame) -> DataFrame:
    """(src, dst, common) for every mutual pair src < dst.

    common counts users adjacent to both. For each pair only the endpoint of
    smaller degree (ties by id) lists its neighbours, and each candidate is
    checked against the edges by a join on the (other end, candidate) pair.
    The work is the sum over pairs of the smaller degree, never a square of
    one user's degree.
    """
    g = undirected_graph(mutual)
    deg = stored(g.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("deg")), "degrees")
    pairs = mutual.where(F.col("src") < F.col("dst")).select("src", "dst")
    with_deg = (
        pairs.join(deg.select(F.col("id").alias("src"), F.col("deg").alias("_ds")), "src")
        .join(deg.select(F.col("id").alias("dst"), F.col("deg").alias("_dd")), "dst")
    )
    src_small = (F.col("_ds") < F.col("_dd")) | ((F.col("_ds") == F.col("_dd")) & (F.col("src") < F.col("dst")))
    oriented = with_deg.select(
        "src",
        "dst",
        F.when(src_small, F.col("src")).otherwise(F.col("dst")).alias("p"),
        F.when(src_small, F.col("dst")).otherwise(F.col("src")).alias("q"),
    )
    wedges = oriented.join(g.select(F.col("src").alias("p"), F.col("dst").alias("w")), "p").where(
        F.col("w") != F.col("q")
    )
    closed = wedges.join(g.select(F.col("src").alias("q"), F.col("dst").alias("w")), ["q", "w"], "left_semi")
    counted = closed.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("common"))
    return pairs.join(counted, ["src", "dst"], "left").select(
        "src", "dst", F.coalesce("common", F.lit(0)).cast("long").alias("common")
    )


def friend_suggestions(mutual: DataFrame, n: int = 10, max_degree: int = 1000) -> DataFrame:
    """(id, suggested, common, rank): top-n friends of friends per user.

    Only middle users with at most ``max_degree`` friends link candidates, so
    each middle user yields at most max_degree^2 ordered pairs. Paths are far
    more than friendships, so the number of tasks follows theirs. Candidates
    already adjacent are removed by an anti-join; the per-user top-n uses a
    ranking filter that Spark applies partially before the shuffle.
    """
    g = undirected_graph(mutual)
    deg = g.groupBy(F.col("src").alias("w")).agg(F.count(F.lit(1)).alias("deg"))
    middle = stored(deg.where(F.col("deg") <= max_degree), "middle-users")
    expected = middle.agg(F.sum(F.col("deg") * (F.col("deg") - 1))).first()[0] or 0
    linking = g.select(F.col("src").alias("w"), F.col("dst").alias("u")).join(middle, "w", "left_semi")
    spokes = dealt_by(linking, "w", least=max(LEAST_TASKS, expected // PATHS_PER_TASK))
    paths = spokes.join(spokes.select("w", F.col("u").alias("v")), "w").where(F.col("u") != F.col("v"))
    counted = paths.groupBy("u", "v").agg(F.count(F.lit(1)).alias("common"))
    fresh = counted.join(g.select(F.col("src").alias("u"), F.col("dst").alias("v")), ["u", "v"], "left_anti")
    w = Window.partitionBy("u").orderBy(F.col("common").desc(), F.col("v").asc())
    return (
        fresh.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(
            F.col("u").alias("id"),
            F.col("v").alias("suggested"),
            F.col("common").cast("long"),
            F.col("rank").cast("int"),
        )
    )


def follower_counts(follows: DataFrame) -> DataFrame:
    """(id, followers, following) over distinct follows; self-follows count in neither."""
    d = follows.select("src", "dst").distinct()
    ends = d.select(
        F.inline(
            F.array(
                F.struct(F.col("dst").alias("id"), F.col("src").alias("other"), F.lit(True).alias("incoming")),
                F.struct(F.col("src").alias("id"), F.col("dst").alias("other"), F.lit(False).alias("incoming")),
            )
        )
    )
    real = F.col("other") != F.col("id")
    return ends.groupBy("id").agg(
        F.count_if(real & F.col("incoming")).cast("long").alias("followers"),
        F.count_if(real & ~F.col("incoming")).cast("long").alias("following"),
    )


def reciprocity_summary(classified: DataFrame) -> DataFrame:
    """One row: follows, mutual_pairs, one_way, reciprocity, self_follows, malformed.

    ``classified`` is raw follow lines with src, dst and reason (null when valid),
    as :func:`amity.sources.lines.classify_follow_lines` gives. One aggregation
    on the canonical pair answers everything: malformed rows fall into groups
    without a first end and are counted there. Rows are dealt out by pair
    before they are aggregated, as in :func:`amity.operators.edges.mutual_edges`;
    the second end of a malformed row only spreads such rows over the tasks.
    """
    valid = F.col("reason").isNull()
    judged = classified.select(
        F.when(valid, F.least("src", "dst")).alias("a"),
        F.when(valid, F.greatest("src", "dst")).otherwise(F.hash("source_file", "line_no") % 1000).alias("b"),
        (valid & (F.col("src") < F.col("dst"))).alias("ab"),
        (valid & (F.col("src") > F.col("dst"))).alias("ba"),
        (~valid).alias("bad"),
    )
    pairs = (
        dealt_by(judged, "a", "b")
        .groupBy("a", "b")
        .agg(F.bool_or("ab").alias("ab"), F.bool_or("ba").alias("ba"), F.count_if("bad").alias("bad"))
    )
    real = F.col("a").isNotNull() & (F.col("a") != F.col("b"))
    summary = pairs.agg(
        F.sum(F.when(real, F.col("ab").cast("int") + F.col("ba").cast("int")).otherwise(0)).alias("follows"),
        F.count_if(real & F.col("ab") & F.col("ba")).alias("mutual_pairs"),
        F.count_if(F.col("a").isNotNull() & (F.col("a") == F.col("b"))).alias("self_follows"),
        F.sum("bad").alias("malformed"),
    )
    follows_n = F.coalesce(F.col("follows"), F.lit(0)).cast("long")
    return summary.select(
        follows_n.alias("follows"),
        F.col("mutual_pairs").cast("long"),
        (follows_n - 2 * F.col("mutual_pairs")).cast("long").alias("one_way"),
        F.when(follows_n == 0, F.lit(None)).otherwise(2 * F.col("mutual_pairs") / follows_n).cast("double").alias(
            "reciprocity"
        ),
        F.col("self_follows").cast("long"),
        F.coalesce(F.col("malformed"), F.lit(0)).cast("long").alias("malformed"),
    )


def triangle_counts(common: DataFrame) -> DataFrame:
    """(id, triangles): triangles through each user, from shared-friend counts.

    Each triangle through u is counted once at each of u's two edges in it,
    so a user's triangles are half the sum of ``common`` over its pairs.
    """
    ends = common.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("id"), F.col("common")),
                F.struct(F.col("dst").alias("id"), F.col("common")),
            )
        )
    )
    return ends.groupBy("id").agg((F.sum("common") / 2).cast("long").alias("triangles"))


def follow_skew(follows: DataFrame, n: int = 10) -> DataFrame:
    """(rank, id, lines, share): the n users named by the most follow lines.

    ``lines`` counts valid follow rows with the user as dst, repeats
    included; ``share`` is their fraction of all valid rows. Both counts are
    partial aggregations; only n rows are ranked.
    """
    per_user = follows.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("lines"))
    total = follows.agg(F.count(F.lit(1))).first()[0] or 0
    top = per_user.orderBy(F.col("lines").desc(), F.col("id").asc()).limit(n)
    w = Window.orderBy(F.col("lines").desc(), F.col("id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "id",
        F.col("lines").cast("long"),
        (F.col("lines") / F.lit(max(total, 1))).cast("double").alias("share"),
    )
