import gzip
import hashlib
import os

import pytest

from amity.llm import web_archives

PAGES = "page_id long, url string, payload string"


@pytest.fixture
def archived(spark, tmp_path):
    """Writes pages to archives, normalises them, and gives (folder, index, rows read back)."""

    def make(rows, name="a"):
        folder = f"file://{tmp_path}/{name} b"
        pages = spark.createDataFrame(rows, PAGES).selectExpr("*", "'given' as digest", "1 as size")
        web_archives.write_page_archives(pages, folder)
        web_archives.normalise_archives(spark, f"{folder}/streams", folder)
        index = spark.read.parquet(f"{folder}/index")
        return f"{tmp_path}/{name} b", index, web_archives.read_archives(index).collect()

    return make


def test_pages_come_back(archived, prose):
    long = prose(60, 1)
    rows = [(3, "http://a.example/x", long), (1, "http://a.example/y z\r\nWARC-Type: x", long), (2, None, "é 漢字"), (4, "u", None), (5, "u", "é 漢字")]
    rows += [(None, "u", long), (6, "u", "WARC/1.1\r\n\r\n" * 9), (7, "u", "x" * 3_000_000)]
    found = {r["record_id"].rpartition(":")[2]: r for r in archived(rows)[2]}
    assert len(found) == len(rows)
    for page_id, _, payload in rows:
        row, payload = found["none" if page_id is None else str(page_id)], (payload or "").encode()
        revisits = payload == long.encode() and page_id != 1
        assert row["record_type"] == ("revisit" if revisits else "response")
        assert row["refers_to"] == ("urn:page:1" if revisits else None)
        assert row["payload"] == (None if revisits else payload)
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == f"sha256:{hashlib.sha256(payload).hexdigest()}"
    assert found["1"]["target_uri"] == "http://a.example/y%20z%0D%0AWARC-Type:%20x"


def test_every_record_can_be_read_alone(archived, prose):
    folder, index, rows = archived([(i, "u", prose(30, i)) for i in range(40)])
    for row in index.collect():
        with open(row["file"].removeprefix("file://"), "rb") as f:
            f.seek(row["offset"])
            record = gzip.decompress(f.read(row["size"]))
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert record.count(b"WARC-Record-ID") == 1 and row["record_id"].encode() in record
    one = web_archives.read_archives(index.where("record_id = '<urn:page:17>'")).collect()
    assert [r["payload"].decode() for r in one] == [prose(30, 17)]


def test_archives_of_other_writers(spark, archived, prose, tmp_path):
    """One stream with bare record types, and one that already has a member per record."""
    record = b"WARC/1.0\r\nWARC-Type: %b\r\nWARC-Record-ID: <urn:x:%b>\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    records = [record % (b"warcinfo", b"1", 4, b"a: b"), record % (b"resource", b"2", 0, b"")]
    os.makedirs(tmp_path / "given")
    (tmp_path / "given" / "one.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "given" / "many.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    web_archives.normalise_archives(spark, f"file://{tmp_path}/given", f"file://{tmp_path}/out")
    found = web_archives.read_archives(spark.read.parquet(f"file://{tmp_path}/out/index")).collect()
    assert sorted((r["record_type"], r["payload"]) for r in found) == [("resource", b"")] * 2 + [("warcinfo", b"a: b")] * 2


def test_no_pages(archived):
    assert archived([])[2] == []
