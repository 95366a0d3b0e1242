"""A Spark session configured for the graph jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_session(master: str | None = None, app_name: str = "amity", **conf: str) -> SparkSession:
    """Build or reuse a session with adaptive execution and UTC time.

    Adaptive execution lets Spark choose broadcast joins from measured sizes,
    merge small shuffle partitions and split skewed ones; graph data is
    skewed towards popular users, so these matter.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
