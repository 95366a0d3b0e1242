"""Stored tables: versions, idempotent commits, ordered key ranges, text sinks."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from amity.sources import sinks
from amity.sources.tables import VersionedTable


def test_commit_is_idempotent_per_step(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-"))
    first = spark.createDataFrame([(1,)], "id long")
    table.commit(first, step=0)
    table.commit(spark.createDataFrame([(2,)], "id long"), step=0)
    assert [r.id for r in table.read(0).collect()] == [1]
    assert VersionedTable(spark, table.path).steps() == [0]


def test_new_version_replaces_without_deleting(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-"))
    table.commit(spark.createDataFrame([(1,)], "id long"))
    table.commit(spark.createDataFrame([(2,)], "id long"))
    assert [r.id for r in table.read().collect()] == [2]
    assert [r.id for r in table.read(0).collect()] == [1]


def test_uncommitted_folder_is_ignored(spark):
    path = tempfile.mkdtemp(prefix="vt-")
    os.makedirs(os.path.join(path, "v00000005-deadbeef"))
    assert VersionedTable(spark, path).last_step() is None


@pytest.mark.parametrize("ranges", [10, None])
def test_stored_tables_are_ordered(spark, ranges):
    path = tempfile.mkdtemp(prefix="ordered-")
    table = VersionedTable(spark, path)
    df = spark.range(0, 5000).selectExpr("(id * 7919) % 5003 AS id", "array(id) AS friends")
    sinks.write_adjacency_table(df, table, ranges)
    folder = table.folder(0)
    if ranges:
        assert sorted(d for d in os.listdir(folder) if d.startswith("key_range=")) == [f"key_range={i}" for i in range(10)]
        files = []
        for i in range(10):
            files += sorted(glob.glob(f"{folder}/key_range={i}/*.parquet"))
    else:
        files = sorted(glob.glob(f"{folder}/*.parquet"))
    ids = [x for f in files for x in pq.read_table(f).column("id").to_pylist()]
    assert ids == sorted(ids) and len(ids) == 5000
    assert sinks.read_stored(table).columns == ["id", "friends"]


def test_text_sinks_round_trip_and_refuse_existing_folders(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="sink-"), "pairs")
    pairs = spark.createDataFrame([(1, 2), (1000000000096, 3)], "src long, dst long")
    sinks.write_pairs(pairs, out)
    assert sorted(map(tuple, sinks.read_pairs_text(spark, out).collect())) == [(1, 2), (1000000000096, 3)]
    with pytest.raises(Exception):
        sinks.write_pairs(pairs, out)
    ids_out = os.path.join(os.path.dirname(out), "ids")
    sinks.write_lines(spark.createDataFrame([(41,), (7,)], "id long"), ids_out)
    assert sorted(r.id for r in sinks.read_ids_text(spark, ids_out).collect()) == [7, 41]


def test_text_readers(spark):
    folder = tempfile.mkdtemp(prefix="text-in-")
    with open(os.path.join(folder, "follows.txt"), "w") as f:
        f.write("1,2\n007,+8\n3,4,extra\n")
    assert sorted(map(tuple, sinks.read_follows(spark, folder).collect())) == [(1, 2), (3, 4), (7, 8)]
    bad = tempfile.mkdtemp(prefix="text-bad-")
    with open(os.path.join(bad, "follows.txt"), "w") as f:
        f.write("1,2\nnot a follow\n")
    with pytest.raises(Exception):
        sinks.read_follows(spark, bad).collect()
    assert sorted(map(tuple, sinks.read_follows(spark, bad, strict=False).collect())) == [(1, 2)]
    pairs = tempfile.mkdtemp(prefix="pairs-in-")
    with open(os.path.join(pairs, "pairs.txt"), "w") as f:
        f.write("1\t2\t3\n4\t5\n6\t\n")
    assert sorted(map(tuple, sinks.read_pairs(spark, pairs, "drop").collect())) == [(4, 5)]
    with pytest.raises(Exception):
        sinks.read_pairs(spark, pairs, "fail").collect()
    ids = tempfile.mkdtemp(prefix="ids-in-")
    with open(os.path.join(ids, "frontier.txt"), "w") as f:
        f.write("00000041\n41\n\n7\n")
    assert sorted(r.id for r in sinks.read_ids(spark, ids).collect()) == [7, 41]


def test_keyed_log_compaction_keeps_the_latest_values(spark):
    from amity.streaming.keyed import KeyedLog

    from pyspark.sql import functions as F

    path = tempfile.mkdtemp(prefix="keyed-")
    log = KeyedLog(spark, path, ["k"], "k long, v long", F.col("v") > 0, compact_every=3)
    for epoch in range(7):
        log.write(spark.createDataFrame([(epoch % 4, epoch), (9, 0 if epoch == 5 else 1)], "k long, v long"), epoch)
    assert log.snapshots.steps() == [2, 5]
    want = {0: 4, 1: 5, 2: 6, 3: 3, 9: 1}
    assert {r.k: r.v for r in log.current().collect()} == {k: v for k, v in want.items() if v > 0}
    assert {r.k: r.v for r in log.current(upto=5, keep_dead=True).collect()}.get(9) is None


def test_delta_log_sums_across_snapshots(spark):
    from amity.streaming.keyed import DeltaLog

    path = tempfile.mkdtemp(prefix="delta-")
    log = DeltaLog(spark, path, ["k"], "k long, n long", compact_every=2)
    for epoch in range(5):
        log.write(spark.createDataFrame([(1, 1), (2, -1 if epoch == 3 else 1)], "k long, n long"), epoch)
    log.write(spark.createDataFrame([(1, 100)], "k long, n long"), 4)
    assert {r.k: r.n for r in log.current().collect()} == {1: 5, 2: 3}
