"""Sampling jobs: smaller trial inputs and random start users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.operators import sampling, traversal
from amity.operators.edges import mutual_edges, undirected_graph
from amity.plans import inputs
from amity.sources import sinks
from amity.sources.lines import parse_follow_lines
from amity.sources.tables import new_folder


def sample_lines_job(
    spark: SparkSession, lines_path: str, output: str, percentage: float = 50.0, seed: int | None = None
) -> DataFrame:
    """Keep each raw line with probability percentage / 100 and store them.

    The percentage is checked before any row is read. The kept lines are
    written as text to ``output``, where other jobs can read them. Returns them
    with their file and line number, from a table stored beside it.
    """
    sampling.check_percentage(percentage)
    kept = sampling.sample_rows(inputs.load_lines(spark, lines_path), percentage, seed)
    kept.write.mode("errorifexists").parquet(output + ".rows")
    stored = spark.read.schema(kept.schema).parquet(output + ".rows")
    sinks.write_lines(stored, output, "value")
    return stored


def sample_lines(spark: SparkSession, folder: str, percentage: float = 50.0, seed: int | None = 42) -> DataFrame:
    """A Bernoulli sample of the raw follow lines, rows unchanged."""
    return sample_lines_job(spark, f"{folder}/follow_lines.parquet", new_folder(spark, "sample"), percentage, seed)


def keyed_follow_sample(spark: SparkSession, lines_path: str, percentage: float = 10.0, seed: int = 42) -> DataFrame:
    """Valid follow rows chosen by the MD5 draw of seed:file:line:copy."""
    rows = parse_follow_lines(inputs.load_lines(spark, lines_path)).rows
    return sampling.sample_keyed(rows, percentage, seed, ["source_file", "line_no"])


def sample_follows_keyed(spark: SparkSession, folder: str, percentage: float = 10.0, seed: int = 42) -> DataFrame:
    """A repeatable keyed sample of follows (src, dst), independent of partitioning."""
    return keyed_follow_sample(spark, f"{folder}/follow_lines.parquet", percentage, seed).select("src", "dst")


def pick_random_users_job(spark: SparkSession, lines_path: str, output: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Pick ``n`` start users weighted by their follow lines; write them as text lines."""
    rows = parse_follow_lines(inputs.load_lines(spark, lines_path)).rows
    picks = sampling.pick_random(rows, n, seed, ["source_file", "line_no"], "src")
    picks.write.mode("errorifexists").parquet(output)
    stored = spark.read.parquet(output)
    sinks.write_lines(stored.orderBy("pick").select("id"), output + ".txt")
    return stored


def pick_random_users(spark: SparkSession, folder: str, n: int = 5, seed: int = 42) -> DataFrame:
    """(pick, id) for ``n`` repeatable random picks of start users."""
    return pick_random_users_job(spark, f"{folder}/follow_lines.parquet", new_folder(spark, "picks"), n, seed)


def trial_reach_from_picks(
    spark: SparkSession, folder: str, seed: int = 42, percentage: float = 10.0, n: int = 5, hops: int = 3
) -> DataFrame:
    """Reach within ``hops`` of each random pick, in the mutual graph of a keyed sample.

    The picks come from the full input; the graph from the sample. All picks
    are searched together in one multi-source traversal.
    """
    lines_path = f"{folder}/follow_lines.parquet"
    sample = keyed_follow_sample(spark, lines_path, percentage, seed).select("src", "dst")
    graph = undirected_graph(mutual_edges(sample))
    picks = pick_random_users(spark, folder, n, seed)
    seeds = picks.select(F.col("id").alias("seed"), F.lit(hops).alias("hops")).distinct()
    counts = traversal.reach_counts(graph, seeds).groupBy("seed").agg(F.sum("users").alias("reached"))
    return picks.join(counts, picks["id"] == counts["seed"], "left").select(
        "pick", "id", F.coalesce("reached", F.lit(1)).cast("long").alias("reached")
    )
