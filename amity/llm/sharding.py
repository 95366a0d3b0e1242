"""Even shards by sampled splitters.

Records are ordered by a hash of their text and then by doc_id, so equal texts
stand together. A size-weighted sample of the records gives splitters at its
quantiles, and the splitters cut the order into many small ranges. Ranges
that turn out overfull are sampled and cut again; one that holds a single
text is cut between its copies. The ranges, in order, fill the shards.

The splitters number a fixed multiple of the shards, whatever the input, so
every task can hold them. Only ranges are numbered by one task each.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.llm.staging import stage

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 8
FIRST, LAST = -(1 << 63), (1 << 63) - 1


def _range_of(splitters: list[tuple[int, int]]) -> Column:
    """How many splitters stand at or before a record's (text_hash, tie)."""
    hashes = np.array([h for h, _ in splitters], np.int64)
    ties = np.array([t for _, t in splitters], np.int64)

    @F.pandas_udf("int")
    def number(text_hash: pd.Series, tie: pd.Series) -> pd.Series:
        values, tie_values = text_hash.to_numpy(np.int64), tie.to_numpy(np.int64)
        low, high = np.searchsorted(hashes, values, "left"), np.searchsorted(hashes, values, "right")
        found = low.copy()
        for at in np.unique(low[low < high]):
            same = (low == at) & (low < high)
            stop = high[same][0]
            found[same] = at + np.searchsorted(ties[at:stop], tie_values[same], "right")
        return pd.Series(found.astype(np.int32))

    return number("text_hash", "tie")


def _choose_splitters(records: DataFrame, shards: int) -> tuple[list[tuple[int, int]], list]:
    """Splitters, and (range, bytes, rows) of each range that has rows, in order."""
    splitters: list[tuple[int, int]] = []
    total, n_rows = records.agg(F.sum("size"), F.count(F.lit(1))).first()
    # Many small records are as much work to number as few large ones, so both fill a range.
    load = F.col("size") / F.lit(float(total or 1)) + F.lit(1.0 / max(n_rows, 1))
    limit = 2 / (shards * RANGES_PER_SHARD)
    while True:
        ranged = records.withColumns({"range": _range_of(splitters), "load": load})
        measured = (
            ranged.groupBy("range")
            .agg(
                F.sum("size").alias("bytes"),
                F.count(F.lit(1)).alias("rows"),
                F.sum("load").alias("load"),
                F.min("text_hash").alias("low"),
                F.max("text_hash").alias("high"),
            )
            .orderBy("range")
            .collect()
        )
        overfull = {r["range"]: r["low"] == r["high"] for r in measured if r["load"] > 2 * limit and r["rows"] > 1}
        if not overfull:
            return splitters, measured
        # A record is drawn with a chance in proportion to its load.
        chance = F.col("load") * (SAMPLES_PER_RANGE / limit)
        draw = F.pmod(F.xxhash64("text_hash", "tie", F.lit(len(splitters))), F.lit(1 << 30)) / F.lit(float(1 << 30))
        sample = ranged.where(F.col("range").isin(list(overfull)) & (draw < chance)).select("range", "text_hash", "tie").collect()
        drawn: dict[int, list[tuple[int, int]]] = {}
        for r in sample:
            drawn.setdefault(r["range"], []).append((r["text_hash"], r["tie"] if overfull[r["range"]] else FIRST))
        lows = {r["range"]: r["low"] for r in measured}
        new = {
            s
            for range_, keys in drawn.items()
            for s in sorted(keys)[SAMPLES_PER_RANGE // 2 :: SAMPLES_PER_RANGE]
            if overfull[range_] or s[0] > lows[range_]
        } - set(splitters)
        if not new:  # what is left are single large records or copies of one row
            return splitters, measured
        splitters = sorted({*splitters, *new})


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): shards with nearly equal bytes.

    ``size`` is the text's UTF-8 bytes plus 1, so that empty and null texts
    count too. ``slot`` numbers the rows of a shard from 0 without gaps.
    Every input row gets one place; rows without a doc_id come last among
    the copies of their text. Shards differ by about a range, a 64th of a
    shard, unless a single text is larger. Equal texts share a shard unless
    they are at a boundary or more than a range.
    """
    text = F.coalesce("text", F.lit(""))
    records = stage(
        docs.select(
            "doc_id",
            F.coalesce("doc_id", F.lit(LAST)).alias("tie"),
            F.xxhash64(text).alias("text_hash"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ),
        "shard-records",
    )
    splitters, measured = _choose_splitters(records, shards)
    total = sum(r["bytes"] for r in measured)
    before = accumulate((r["bytes"] for r in measured), initial=0)
    places, filled = [], [0] * shards
    for r, start in zip(measured, before):
        shard = min(shards - 1, int(shards * (start + r["bytes"] / 2) / total))
        places.append((r["range"], shard, filled[shard]))
        filled[shard] += r["rows"]
    ranges = docs.sparkSession.createDataFrame(places, "range int, shard int, first_slot long")
    own = F.row_number().over(Window.partitionBy("range").orderBy("text_hash", "tie", "size"))
    return (
        records.withColumn("range", _range_of(splitters))
        .withColumn("place", own - 1)
        .join(F.broadcast(ranges), "range")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot"))
    )
