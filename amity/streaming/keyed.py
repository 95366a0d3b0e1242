"""Keyed tables kept current by micro-batches: upserts as an append-only log.

Each micro-batch appends the new values of the keys it touched as one step
(the batch's epoch id) of a change log; a step that is already in the log is
not written again, so a replayed batch changes nothing. The current table is
the latest value per key, a single aggregation over the log. Compaction
writes that current table as a snapshot, after which reads start from the
snapshot, so the cost of a read stays in proportion to the live table plus
recent changes. Earlier steps stay readable: the table as of any epoch can
be rebuilt, which is what lets a batch compute its changes from the state
before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.sources.tables import VersionedTable


class KeyedLog:
    """A table keyed by ``keys``, written as steps of changed rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        schema: str,
        live: Column | None = None,
        compact_every: int = 25,
    ):
        self.spark = spark
        self.compact_every = compact_every
        self.keys = keys
        self.schema = schema
        self.live = live
        self.changes = VersionedTable(spark, f"{path}/changes")
        self.snapshots = VersionedTable(spark, f"{path}/snapshots")

    def write(self, rows: DataFrame, epoch: int) -> None:
        """Record the new values of the keys in ``rows`` as step ``epoch``.

        Every ``compact_every`` epochs the live table is also written as a
        snapshot, so reads stay in proportion to the table, not its history.
        """
        self.changes.commit(rows, step=epoch)
        if self.compact_every and epoch % self.compact_every == self.compact_every - 1:
            self.compact(epoch)

    def _values(self) -> list[str]:
        empty = self.spark.createDataFrame([], self.schema)
        return [c for c in empty.columns if c not in self.keys]

    def current(self, upto: int | None = None, keep_dead: bool = False) -> DataFrame:
        """The latest row per key over steps <= ``upto`` (default: all)."""
        snap_steps = [s for s in self.snapshots.steps() if upto is None or s <= upto]
        base = None
        after = -1
        if snap_steps:
            after = snap_steps[-1]
            base = self.snapshots.read(after, self.schema).withColumn("step", F.lit(after).cast("long"))
        changes = self.changes.read_all(self.schema, upto=upto, after=after)
        rows = changes if base is None else base.unionByName(changes)
        values = self._values()
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "step").alias("_v"))
        out = latest.select(*self.keys, *[F.col("_v")[v].alias(v) for v in values])
        if self.live is not None and not keep_dead:
            out = out.where(self.live)
        return out

    def compact(self, upto: int) -> None:
        """Write the live rows as of ``upto`` as a snapshot."""
        if upto in self.snapshots.steps():
            return
        self.snapshots.commit(self.current(upto), step=upto)


class DeltaLog:
    """Per-key values kept as an append-only log of changes.

    Each micro-batch appends its changes as one step; the current value of a
    key combines the latest snapshot and later steps with ``combine`` (a sum
    for counters, ``bool_or`` for flags that only ever turn on), so a batch
    writes in proportion to its own changes and never reads the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: list[str], schema: str, compact_every: int = 25, combine=F.sum
    ):
        self.spark = spark
        self.combine = combine
        self.keys = keys
        self.schema = schema
        self.compact_every = compact_every
        self.changes = VersionedTable(spark, f"{path}/changes")
        self.snapshots = VersionedTable(spark, f"{path}/snapshots")

    def write(self, deltas: DataFrame, epoch: int) -> None:
        self.changes.commit(deltas, step=epoch)
        if self.compact_every and epoch % self.compact_every == self.compact_every - 1:
            if epoch not in self.snapshots.steps():
                self.snapshots.commit(self.current(epoch), step=epoch)

    def current(self, upto: int | None = None) -> DataFrame:
        snap_steps = [s for s in self.snapshots.steps() if upto is None or s <= upto]
        after = snap_steps[-1] if snap_steps else -1
        rows = self.changes.read_all(self.schema, upto=upto, after=after).drop("step")
        if snap_steps:
            rows = self.snapshots.read(after, self.schema).unionByName(rows)
        values = [c for c in rows.columns if c not in self.keys]
        types = dict(rows.dtypes)
        return rows.groupBy(*self.keys).agg(*[self.combine(v).cast(types[v]).alias(v) for v in values])
