"""Approximate reach queries over the mutual-friendship graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.operators.sketch import approx_reach, approx_reach_all
from amity.plans import inputs


def approx_reach_count(spark: SparkSession, folder: str, source: int = 41, hops: int = 3) -> DataFrame:
    """Estimated users within ``hops`` mutual friendships of ``source`` (reached)."""
    value = approx_reach(inputs.friendship_graph(spark, folder), source, hops)
    return spark.createDataFrame([(value,)], "reached double")


def approx_reach_all_users(spark: SparkSession, folder: str, hops: int = 2) -> DataFrame:
    """Estimated users within ``hops`` mutual friendships of every user."""
    mutual = inputs.mutual_pairs(spark, folder)
    nodes = mutual.select(F.inline(F.array(F.struct(F.col("src").alias("id")), F.struct(F.col("dst").alias("id")))))
    graph = inputs.friendship_graph(spark, folder)
    return approx_reach_all(graph, nodes, hops)
