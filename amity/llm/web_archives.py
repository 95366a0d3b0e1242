"""Web archives (WARC 1.1) that can be read at any record.

An archive compressed as one gzip stream can only be read from its start. The
normaliser inflates such a stream once and writes every record again as a gzip
member of its own, with an index of where each one begins. Any record, or any
stretch of records, can then be read alone, so Spark can deal a large archive
out to many tasks.

An archive folder holds:

- ``streams``: archives as Spark writes them, each file one gzip stream;
- ``records``: the normalised ``.warc.gz`` files;
- ``index``: a Parquet table with a row per record. Tasks that were lost or
  tried again may leave further files in ``records``, which it does not name.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.staging import stage

LINE = "\r\n"
PIECE_BYTES = 1 << 20
READ_BYTES = 64 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX = "file string, offset long, size long, record_id string, record_type string, target_uri string"
_RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string,"
    " payload_digest string, payload_bytes long, payload binary"
)


def _open_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path in it."""
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return arrow_fs.LocalFileSystem(), unquote(parts.path) if "%" in uri else uri.removeprefix("file:").replace("///", "/", 1)
    return arrow_fs.FileSystem.from_uri(uri)


def mark_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``pages`` (page_id, url, payload) with ``digest``, ``size`` and ``first_page``.

    ``first_page`` is the smallest page_id of all pages with the same payload,
    for payloads of ``min_bytes`` or more that occur twice, else null. Only
    such payloads get a row in the joined table.
    """
    payload = F.encode("payload", "utf-8")
    sized = pages.withColumns({"digest": F.sha2(payload, 256), "size": F.octet_length("payload").cast("long")})
    seen = sized.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("n"))
    # Stored first, so that a payload that very many pages share can be split over tasks.
    repeated = stage(seen.where("n > 1").select("digest", "first_page"), "repeated-payloads")
    return sized.join(repeated.hint("merge"), "digest", "left")


def _header(*fields: tuple[str, Column]) -> Column:
    """Header lines of the fields that are not null."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(LINE)) for name, value in fields]
    return F.concat(*[F.coalesce(line, F.lit("")) for line in lines])


def page_uri(page_id: Column) -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")))


def write_page_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each page (page_id, url, payload) to ``folder``/streams, each file one gzip stream.

    Of pages with equal payloads of 100 bytes or more, the one with the
    smallest page_id is a response; the others revisit it and leave the
    payload out. A null payload counts as empty. Rows that repeat the
    smallest page_id are all responses; a page without an id never is the one
    that others revisit. White space in a url is percent-encoded.
    """
    pages = mark_revisits(pages.select("page_id", "url", F.coalesce("payload", F.lit("")).alias("payload")))
    revisits = F.col("first_page").isNotNull() & ~F.col("first_page").eqNullSafe(F.col("page_id"))
    url = F.col("url")
    for sign in " \t\r\n\x0b\x0c":
        url = F.replace(url, F.lit(sign), F.lit(f"%{ord(sign):02X}"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), "size", F.lit(LINE * 2)
    )
    block = F.when(revisits, http).otherwise(F.concat(http, "payload"))
    header = _header(
        ("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<"), page_uri(F.col("page_id")), F.lit(">"))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.coalesce(url, page_uri(F.col("page_id")))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.when(revisits, F.concat(F.lit("<"), page_uri(F.col("first_page")), F.lit(">")))),
        ("WARC-Profile", F.when(revisits, SAME_PAYLOAD)),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    )
    records = pages.select(F.concat(F.lit(f"WARC/1.1{LINE}"), header, F.lit(LINE), block))
    records.write.option("lineSep", LINE * 2).option("compression", "gzip").text(f"{folder}/streams")


def _read_header(stream) -> tuple[bytes, dict[str, str]] | None:
    """A record's header as it stands and by field in lower case; None at the end of the archive."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"a WARC record begins with {line[:40]!r}")
    lines = [line]
    while lines[-1] not in (b"\r\n", b"\n", b""):
        lines.append(stream.readline())
    fields = (x.decode("utf-8", "replace").partition(":") for x in lines[1:-1])
    return b"".join(lines), {name.strip().lower(): value.strip() for name, _, value in fields}


def _copy_records(stream, out) -> Iterator[dict]:
    """Write each record of an inflated archive as its own gzip member; gives where it lies."""
    offset = 0
    while (found := _read_header(stream)) is not None:
        header, fields = found
        member = zlib.compressobj(6, zlib.DEFLATED, 31)
        size = out.write(member.compress(header))
        left = int(fields["content-length"])
        while left:
            piece = stream.read(min(left, PIECE_BYTES))
            if not piece:
                raise ValueError(f"the archive ends within record {fields.get('warc-record-id')}")
            size += out.write(member.compress(piece))
            left -= len(piece)
        size += out.write(member.compress(b"\r\n\r\n") + member.flush())
        yield {
            "offset": offset,
            "size": size,
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"),
        }
        offset += size


def normalise_archives(spark: SparkSession, streams: str, folder: str) -> None:
    """Write the records of all gzip-compressed archives in ``streams`` as members of their own, with their index.

    Each archive is inflated once, in pieces, so neither its size nor that of
    a record is limited by memory. Archives that are damaged or end within a
    record raise an error.
    """

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            source, source_path = _open_filesystem(path)
            file = f"{folder}/records/{uuid.uuid4().hex}.warc.gz"
            target, target_path = _open_filesystem(file)
            target.create_dir(target_path.rpartition("/")[0])
            with gzip.open(source.open_input_stream(source_path, compression=None)) as stream, target.open_output_stream(target_path, compression=None) as out:
                rows = []
                for row in _copy_records(stream, out):
                    rows.append({"file": file} | row)
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, _INDEX_TYPES)
                        rows.clear()
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _INDEX_TYPES)

    files = spark.read.format("binaryFile").load(streams).select("path")
    files.mapInArrow(rewrite, _INDEX).write.parquet(f"{folder}/index")


_INDEX_TYPES = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("size", pa.int64()),
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("target_uri", pa.string()),
    ]
)
_RECORD_TYPES = pa.schema(
    [(n, pa.string()) for n in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def _parse_record(data: bytes) -> dict:
    """One gzip member as a row. The payload of an HTTP message is what follows its header."""
    data = zlib.decompress(data, 31)
    head, _, block = data.partition(b"\r\n\r\n")
    fields = {n.strip().lower(): v.strip() for n, _, v in (x.decode("utf-8", "replace").partition(":") for x in head.split(b"\r\n")[1:])}
    block = block[: int(fields["content-length"])]
    stated = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(b"\r\n\r\n")
        lengths = [x.partition(b":")[2] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        stated = int(lengths[0]) if lengths else None
    revisit = fields.get("warc-type") == "revisit"
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": fields.get("warc-payload-digest"),
        "payload_bytes": stated if revisit else len(block),
        "payload": None if revisit else block,
    }


def read_archives(index: DataFrame) -> DataFrame:
    """The records that ``index``, or chosen rows of it, names.

    (record_id, record_type, target_uri, refers_to, payload_digest,
    payload_bytes, payload). A revisit has no payload of its own; its size and
    digest are those of the payload it stands for. Tasks get stretches of
    about ``READ_BYTES``, and read neighbouring records at once.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            rows = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            while rows:
                path, start, end = rows[0][0], rows[0][1], rows[0][1]
                count = 0
                while count < len(rows) and rows[count][:2] == (path, end) and (not count or end + rows[count][2] - start <= PIECE_BYTES):
                    end += rows[count][2]
                    count += 1
                if path != name:
                    system, local = _open_filesystem(path)
                    name, file = path, system.open_input_file(local)
                data = file.read_at(end - start, start)
                found = [_parse_record(data[offset - start : offset - start + size]) for _, offset, size in rows[:count]]
                yield pa.RecordBatch.from_pylist(found, _RECORD_TYPES)
                rows = rows[count:]

    total = index.agg(F.sum("size")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, total // READ_BYTES)
    placed = index.select("file", "offset", "size").repartitionByRange(tasks, "file", "offset")
    return placed.sortWithinPartitions("file", "offset").mapInArrow(read, _RECORDS)
