"""Samples of rows and random picks of users.

Unkeyed sampling uses Spark's per-partition Bernoulli sampler: one pass, no
shuffle. Keyed sampling and picking hash each row's identity with MD5, so
the choice depends only on the seed and the row, never on partitioning,
file order or reruns.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.functions.ids import md5_draw, md5_prefix_value
from amity.operators.edges import dealt_by


def check_percentage(percentage: float) -> float:
    """Validate a percentage in [0, 100] and return it as a fraction."""
    p = float(percentage)
    if not 0.0 <= p <= 100.0:
        raise ValueError(f"percentage must lie in [0, 100], not {percentage!r}")
    return p / 100.0


def sample_rows(df: DataFrame, percentage: float = 50.0, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability percentage / 100.

    Rows are kept unchanged. 0 keeps nothing and 100 keeps everything; other
    fractions are exact, not rounded to whole percents.
    """
    fraction = check_percentage(percentage)
    if fraction == 0.0:
        return df.limit(0)
    if fraction == 1.0:
        return df
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def number_copies(rows: DataFrame, identity: list[str]) -> DataFrame:
    """Number identical rows 1, 2, ... in a ``copy`` column.

    Identical rows are interchangeable, so which copy gets which number does
    not matter. One hash aggregation counts each distinct row, and the count
    is expanded back into numbered copies; there is no sort and no window.
    Few rows repeat, so they are dealt out by ``identity`` first: counting
    them where they are read would hold nearly all rows of a file split in
    memory. ``identity`` must be among the row's columns.
    """
    missing = [c for c in identity if c not in rows.columns]
    if missing:
        raise ValueError(f"identity columns not in the rows: {missing}")
    counted = dealt_by(rows, *identity).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_m"))
    return counted.select(*rows.columns, F.explode(F.sequence(F.lit(1), F.col("_m"))).alias("copy"))


def keyed_draw(rows: DataFrame, seed: int, identity: list[str]) -> DataFrame:
    """Add ``h``: MD5 hex of seed:identity...:copy, the row's repeatable draw.

    Where part of the identity is null, as the line numbers of plain text
    files are, the whole row identifies itself.
    """
    numbered = number_copies(rows, identity)
    named = reduce(and_, [F.col(c).isNotNull() for c in identity])
    whole = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in rows.columns]
    seed_text = F.lit(int(seed))
    return numbered.withColumn(
        "h", F.when(named, md5_draw(seed_text, *identity, "copy")).otherwise(md5_draw(seed_text, *whole, "copy"))
    )


def sample_keyed(rows: DataFrame, percentage: float = 10.0, seed: int = 42, identity: list[str] | None = None) -> DataFrame:
    """Rows whose draw's first 8 hex digits fall below percentage / 100 * 2^32.

    A larger percentage with the same seed only adds rows.
    """
    fraction = check_percentage(percentage)
    identity = identity or ["source_file", "line_no"]
    drawn = keyed_draw(rows, seed, identity)
    return drawn.where(md5_prefix_value("h") < F.lit(fraction * 4294967296.0)).drop("h", "copy")


def pick_random(rows: DataFrame, n: int = 5, seed: int = 42, identity: list[str] | None = None, column: str = "src") -> DataFrame:
    """(pick, id): ``column`` of the n rows with the smallest draw.

    Users are weighted by their rows and may be picked more than once.
    Ordering by the draw with a limit plans as a distributed top-k: each
    task keeps its n smallest rows and only those meet on one task.
    """
    identity = identity or ["source_file", "line_no"]
    drawn = keyed_draw(rows, seed, identity)
    top = drawn.orderBy("h").limit(n)
    w = Window.orderBy("h")
    return top.select(F.row_number().over(w).cast("int").alias("pick"), F.col(column).alias("id"))
