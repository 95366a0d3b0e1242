"""Token ids in bit-packed files, written and read by Spark.

A token folder holds the ids of all documents as one sequence in ascending
doc_id order. Each id takes the least number of bits that the vocabulary
needs. The folder has two Parquet tables:

- ``blocks``: consecutive stretches of the sequence. ``payload`` holds
  ``n_ids`` packed ids from position ``first_id`` of its part on, and
  ``doc_ids`` and ``doc_ends`` say which documents end where in it.
- ``parts``: the position in the whole sequence at which each part starts.

A block ends with the document that fills it, so each can be unpacked by
itself with a few numpy operations, and the ids at any position are found by
reading one block.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import gcd

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from amity.llm.byte_bpe import SPLIT_PATTERN
from amity.llm.words import text_chunks

BLOCK_IDS = 1 << 20
CHUNK_BYTES = 8 << 20
# Once more are kept, all are forgotten.
KNOWN_SEGMENTS = 1_000_000
# White space on both sides of a space is one piece with it, so the text can't be cut there.
_SPANNED_SPACE = regex.compile(r"\s (?:\s|\Z)")
# Byte-level vocabularies write a byte that prints in Latin-1 as itself, and the others as the signs from 256 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))}
BLOCK_SCHEMA = (
    "part int, first_id long, n_ids long, bits int, doc_ids array<long>, doc_ends array<long>, payload binary"
)


def bits_for(vocabulary: int) -> int:
    """The bits that every id below ``vocabulary`` fits in."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bits first."""
    period = 8 // gcd(bits, 8)
    rows = np.zeros((-(-len(ids) // period), period), np.uint64)
    rows.ravel()[: len(ids)] = ids
    packed = np.zeros((len(rows), bits * period // 8), np.uint8)
    for k in range(period):
        byte, shift = divmod(k * bits, 8)
        value = rows[:, k] << np.uint64(shift)
        for j in range(-(-(shift + bits) // 8)):
            packed[:, byte + j] |= (value >> np.uint64(8 * j)).astype(np.uint8)
    return packed.tobytes()


def unpack(payload: bytes, bits: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop`` of a payload; only their bytes are read."""
    period = 8 // gcd(bits, 8)
    size = bits * period // 8
    packed = np.frombuffer(payload, np.uint8).reshape(-1, size)
    stop = len(packed) * period if stop is None else stop
    packed = packed[start // period : -(-stop // period)]
    ids = np.zeros((len(packed), period), np.uint32)
    for k in range(period):
        byte, shift = divmod(k * bits, 8)
        value = np.zeros(len(packed), np.uint64)
        for j in range(-(-(shift + bits) // 8)):
            value |= packed[:, byte + j].astype(np.uint64) << np.uint64(8 * j)
        ids[:, k] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    skipped = start // period * period
    return ids.ravel()[start - skipped : stop - skipped]


class TextEncoder:
    """Encodes whole texts with the merge model of a byte-level BPE tokenizer.

    Such a tokenizer encodes each match of its split pattern on its own. No
    match goes on past a space after another character, so texts are first cut
    at their spaces, which is fast. Only segments not met before are split by
    the pattern, and only pieces not met before go through the model.
    """

    def __init__(self, definition: str, split_pattern: str = SPLIT_PATTERN, most: int = KNOWN_SEGMENTS):
        self.model = Tokenizer.from_str(definition).model
        self.pattern = regex.compile(split_pattern)
        self.most = most
        # A segment stands for itself after a space; with a space before it, for itself without one.
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each text; none for a null or empty one."""
        known = self.known
        if len(known) > self.most:
            known.clear()
        whole = {i: self._by_piece(t) for i, t in enumerate(texts) if t and _SPANNED_SPACE.search(t)}
        cut = [f" {t}".split(" ")[1:] if t and i not in whole else [] for i, t in enumerate(texts)]
        for segments in cut:
            if segments and segments[0]:
                segments[0] = " " + segments[0]
            else:
                del segments[:1]
        for segment in set().union(*cut):
            if segment not in known:
                after_space = segment[:1] != " "
                text = f" {segment}" if after_space else segment[1:]
                known[segment] = self._encode(text) if after_space and segment.isalpha() else self._by_piece(text)
        for i, segments in enumerate(cut):
            yield np.frombuffer(whole[i] if i in whole else b"".join(map(known.__getitem__, segments)), np.uint32)

    def _by_piece(self, text: str) -> bytes:
        found = []
        for piece in self.pattern.findall(text):
            key = piece[1:] if piece[0] == " " else f" {piece}"
            ids = self.known.get(key)
            if ids is None or piece[:2] == "  ":  # several spaces are no segment
                ids = self._encode(piece)
                if piece[:2] != "  ":
                    self.known[key] = ids
            found.append(ids)
        return b"".join(found)

    def _encode(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            signs = piece.replace(" ", chr(BYTE_SIGNS[0x20]))
        else:
            signs = piece.encode().decode("latin-1").translate(BYTE_SIGNS)
        return array("I", [token.id for token in self.model.tokenize(signs)]).tobytes()


@lru_cache(1)
def _text_encoder(definition: str) -> TextEncoder:
    """One per Python worker, which runs many tasks and so meets frequent words again."""
    return TextEncoder(definition)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Encode each whole text, append ``end_id``, and write a new token folder.

    A null or empty text is its end id alone. Documents without a doc_id come
    last; rows that repeat a doc_id all stay, next to each other.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    bits = bits_for(max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1))

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _text_encoder(definition)
        part, first = TaskContext.get().partitionId(), 0
        doc_ids, ids, filled = [], [], 0

        def block() -> pa.RecordBatch:
            row = {
                "part": [part],
                "first_id": [first],
                "n_ids": [filled],
                "bits": [bits],
                "doc_ids": [doc_ids],
                "doc_ends": [np.cumsum([len(x) for x in ids])],
                "payload": [pack(np.concatenate(ids), bits)],
            }
            return pa.record_batch({k: pa.array(v, t) for (k, v), t in zip(row.items(), _BLOCK_TYPES)})

        for chunk in text_chunks(batches, limit=CHUNK_BYTES):
            for doc_id, text_ids in zip(chunk.column("doc_id").to_pylist(), encode(chunk.column("text").to_pylist())):
                doc_ids.append(doc_id)
                ids.append(np.append(text_ids, np.uint32(end_id)))
                filled += len(ids[-1])
                if filled >= block_ids:
                    yield block()
                    first, filled, doc_ids, ids = first + filled, 0, [], []
        if filled:
            yield block()

    order = F.col("doc_id").asc_nulls_last()
    ordered = docs.select("doc_id", "text").repartitionByRange(order).sortWithinPartitions(order)
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")
    sizes = docs.sparkSession.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes.select("part", F.coalesce(before, F.lit(0)).alias("part_start")).write.parquet(f"{folder}/parts")


_BLOCK_TYPES = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    """All blocks with their place in the whole sequence; there is one row per part to join."""
    parts = spark.read.parquet(f"{folder}/parts")
    blocks = spark.read.parquet(f"{folder}/blocks").join(parts, "part")
    return blocks.withColumn("start", F.col("part_start") + F.col("first_id"))


def document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, from its ids in the files.

    ``start`` counts the ids of all documents before it. The checksum is that
    of the ids as little-endian unsigned 32-bit integers.
    """

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["payload"], row["bits"], 0, row["n_ids"]).astype("<u4")
                ends = np.array(row["doc_ends"], np.int64)
                starts = np.append(0, ends[:-1])
                checks = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": starts + row["start"],
                        "n_tokens": ends - starts,
                        "ids_crc32": pa.array(checks, pa.int64()),
                    }
                )

    columns = _blocks(spark, folder).select("start", "n_ids", "bits", "doc_ids", "doc_ends", "payload")
    return columns.mapInArrow(digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_ids(spark: SparkSession, folder: str, start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` to ``stop`` of the sequence, for training batches.

    Reads only the blocks that hold them.
    """
    near = _blocks(spark, folder).where((F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start))
    found = [
        unpack(r["payload"], r["bits"], max(0, start - r["start"]), min(r["n_ids"], stop - r["start"]))
        for r in near.select("start", "n_ids", "bits", "payload").orderBy("start").toLocalIterator()
    ]
    return np.concatenate(found) if found else np.zeros(0, np.uint32)
