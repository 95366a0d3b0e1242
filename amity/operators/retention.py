"""How long follows last, by the way in which they came about."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def retention(periods: DataFrame) -> DataFrame:
    """(surface, day, at_risk, ended, kept) for each day up to a surface's largest age.

    ``periods`` has (surface, age, over): the age in days at the end, or so far
    if the follow is not ``over``. ``kept`` is the Kaplan-Meier estimate of the share
    that lasts longer than ``day`` days, so follows that still stand count only for as
    long as they were seen. Periods are added up by age before anything is sorted.
    """
    by_age = periods.groupBy("surface", F.col("age").alias("day")).agg(F.count(F.lit(1)).alias("periods"), F.count_if("over").alias("ended"))
    days = by_age.groupBy("surface").agg(F.max("day").alias("last")).select("surface", F.explode(F.sequence(F.lit(0), "last")).alias("day"))
    surface = Window.partitionBy("surface")
    at_risk = F.sum("periods").over(surface.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lasting = F.product(1 - F.col("ended") / F.col("at_risk"))
    return (
        days.join(by_age, ["surface", "day"], "left")
        .fillna(0, ["periods", "ended"])
        .withColumn("at_risk", at_risk)
        .withColumn("kept", lasting.over(surface.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .select("surface", "day", "at_risk", "ended", "kept")
    )
