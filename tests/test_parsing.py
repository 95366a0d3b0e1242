"""Line parsing: which raw lines are valid, and what they give."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from amity.sources import lines as L


def raw(spark, values):
    return spark.createDataFrame([("f.txt", i + 1, v) for i, v in enumerate(values)], "source_file string, line_no long, value string")


def follows(spark, values):
    return [(r.src, r.dst) for r in L.parse_follow_lines(raw(spark, values)).rows.orderBy("line_no").collect()]


def test_follow_lines_valid_forms(spark):
    assert follows(spark, ["3,4,extra", "007,+8", " 1, 2 ", "3000000000,1", "4141,4138,", "5,6\r"]) == [
        (3, 4), (7, 8), (1, 2), (3000000000, 1), (4141, 4138), (5, 6)
    ]


def test_follow_lines_malformed(spark):
    # Made-up dirty lines of the kinds found in exported follow files.
    bad = ["1", "a,b", "1,", "", ",177", "4912;4908", "NaN,2216", "12.5,4", "0x1F,4", "１２,1701", "٣,4", "9223372036854775808,1"]
    parsed = L.parse_follow_lines(raw(spark, bad))
    assert parsed.rows.count() == 0
    reasons = {r.value: r.reason for r in parsed.rejects.collect()}
    assert reasons[""] == "blank" and reasons["1"] == "one field" and reasons["1,"] == "bad second id"
    assert len(reasons) == len(bad)


def test_follow_lines_strict_mode_fails(spark):
    with pytest.raises((PySparkException, CapturedException, Exception)):
        L.parse_follow_lines(raw(spark, ["1,2", "oops"]), strict=True).rows.collect()


def test_pair_lines_modes(spark):
    values = ["1\t2\t3", "1\t", "", "1\t2\t", "\t2", "a\tb", " 4\t5 "]
    drop = [(r.src, r.dst) for r in L.parse_pair_lines(raw(spark, values), "drop").rows.orderBy("line_no").collect()]
    assert drop == [(1, 2), (4, 5)]
    fail = [(r.src, r.dst) for r in L.parse_pair_lines(raw(spark, values), "fail").rows.orderBy("line_no").collect()]
    assert fail == [(1, 2), (1, 2), (4, 5)]


def test_start_lines(spark):
    parsed = L.parse_start_lines(raw(spark, ["00000104", "104", " 7\t", "", "x12", "8\r"]))
    assert sorted(r.id for r in parsed.rows.collect()) == [7, 8, 104, 104]
    assert [r.value for r in parsed.rejects.collect()] == ["x12"]


def test_friend_lists_merge_keys(spark):
    df = spark.createDataFrame(
        [("00012345", "00000001,00000001,"), ("12345", "7, x ,00000003"), ("bad", "1"), ("00000009", None)],
        "row_key string, friends string",
    )
    out = {r.id: r.friends for r in L.decode_friend_lists(df).collect()}
    assert out == {12345: [1, 1, 3, 7], 9: []}


def test_reach_requests(spark):
    df = spark.createDataFrame(
        [(1, " 00000041 ", 3, " Lookup "), (2, "12", -1, "lookup"), (3, None, 2, "closure"), (4, "5", 2, "walk"), (5, "5", 0, "CLOSURE")],
        "request_id long, source_key string, hops int, method string",
    ).selectExpr("*", "current_timestamp() AS requested_at")
    parsed = L.parse_reach_requests(df)
    assert sorted((r.request_id, r.source, r.hops, r.method) for r in parsed.rows.collect()) == [
        (1, 41, 3, "lookup"), (5, 5, 0, "closure")
    ]
    assert {r.request_id: r.reason for r in parsed.rejects.collect()} == {2: "bad hops", 3: "bad source", 4: "bad method"}


def test_pad_never_truncates(spark):
    from amity.functions.ids import pad_id

    out = [r.p for r in spark.createDataFrame([(41,), (123456789,), (1000000000096,)], "id long").select(pad_id("id").alias("p")).collect()]
    assert out == ["00000041", "123456789", "1000000000096"]


def test_a_field_of_white_space_is_an_extra_field(spark):
    from amity.sources.lines import parse_pair_lines

    lines = spark.createDataFrame([("f", 1, "1\t2\t\r"), ("f", 2, "1\t2\t")], "source_file string, line_no long, value string")
    parsed = parse_pair_lines(lines, "drop")
    assert [r.line_no for r in parsed.rows.collect()] == [2]
    assert [r.reason for r in parsed.rejects.collect()] == ["extra fields"]


def test_queries_store_what_they_reject(spark, small_dir, tmp_path):
    from amity.plans import graph, reach

    # A made-up start file with a bad line, beside the given tables.
    starts = spark.createDataFrame([("s", 1, "41"), ("s", 2, "forty-two")], "source_file string, line_no long, value string")
    starts.write.parquet(str(tmp_path / "in" / "start_lines.parquet"))
    for query, source in (
        (graph.parse_follow_lines_query, small_dir),
        (graph.parse_pair_lines_query, small_dir),
        (reach.parse_start_lines, str(tmp_path / "in")),
        (reach.parse_reach_requests, small_dir),
    ):
        folder = str(tmp_path / query.__name__)
        query(spark, source, quarantine=folder)
        assert spark.read.parquet(folder).where("reason is null").count() == 0
        assert spark.read.parquet(folder).count() > 0
