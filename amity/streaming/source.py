"""The follow-event stream: reading it, judging events and running queries.

Events are read with Structured Streaming's file source, so a folder where
new Parquet files land is a stream; the source's checkpoint records which
files were taken, which is what lets a stopped job resume without losing or
repeating a file. Queries run with the ``availableNow`` trigger: they take
everything present, in as many micro-batches as the source limits allow,
and stop, which suits scheduled jobs as well as tests.
"""

from __future__ import annotations

import glob as _glob
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EVENT_SCHEMA = (
    "event_id long, src_user long, dst_user long, action string, "
    "event_time timestamp, ingest_time timestamp, client string"
)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_path(path: str) -> str:
    """A path the file source accepts: a single file becomes a one-file glob."""
    p = path.rstrip("/")
    if p.endswith(".parquet") and not _glob.has_magic(p) and not p.endswith("]"):
        return p[:-1] + "[" + p[-1] + "]"
    return p


def read_events(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The follow events under ``path`` as a stream, in file arrival order."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(stream_path(path))


def normalized_action(c: Column | str = "action") -> Column:
    """The action with white space trimmed from both ends, lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def corrupt_reason(action: Column | None = None) -> Column:
    """Why an event is corrupt, or null: no dst_user, or an unknown action."""
    action = normalized_action() if action is None else action
    return F.when(F.col("dst_user").isNull(), F.lit("missing dst_user")).when(
        action.isNull() | ~action.isin("follow", "unfollow"), F.lit("bad action")
    )


def clean(events: DataFrame) -> DataFrame:
    """Events that are not corrupt, with the action normalized.

    Works on a stream or a table; redelivered copies are not removed here.
    """
    action = normalized_action()
    return events.where(corrupt_reason(action).isNull()).withColumn("action", action)


def last_event(prefix: str = "") -> Column:
    """The struct whose maximum is the last event: later event_time, then
    later ingest_time, then larger event_id."""
    return F.struct(
        F.col("event_time"), F.col("ingest_time"), F.col("event_id"), F.col("action")
    ).alias(prefix + "last")


def use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    State for per-pair and per-event keys outgrows executor memory at scale;
    RocksDB keeps it on local disk with checkpoints in the shared folder.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def run(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    mode: str = "update",
    stage: str | None = None,
) -> StreamingQuery:
    """Run a streaming query to the end of the available input and stop.

    Each micro-batch is handed to ``on_batch`` with its epoch id; rerunning
    with the same ``checkpoint`` continues where it stopped, and a batch
    that was running when it stopped is handed over again with the same id,
    so ``on_batch`` must be idempotent per epoch.

    A batch of a stateful query must be computed exactly once. When
    ``on_batch`` reads its batch more than once, pass ``stage``: the batch is
    then written once as step ``epoch`` of a versioned table there and
    ``on_batch`` gets the stored rows.
    """
    from amity.sources.tables import VersionedTable

    use_rocksdb(stream.sparkSession)
    handler = on_batch
    if stage is not None and on_batch is not None:
        staged = VersionedTable(stream.sparkSession, stage)
        schema = stream.schema

        def handler(batch: DataFrame, epoch: int) -> None:
            staged.commit(batch, step=epoch)
            on_batch(staged.read(epoch).select(*schema.fieldNames()), epoch)

    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
