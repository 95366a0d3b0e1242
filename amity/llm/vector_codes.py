"""Short codes for vectors, by product quantisation in exact integers.

Vectors are cut into parts of equal width. Each part position has a codebook,
and a vector's code names the nearest entry for each of its parts. Components
are scaled to integers, so the same input gives the same code on any number
of machines.

Codebooks are refined in rounds over stored blocks. A task sorts a chunk of
vectors along a Hilbert curve, once for each part position, and cuts it into
flat blocks of neighbours that keep the box they lie in and their sum. In a
round, the distances between a block's box and the entries leave a short list
of entries that can be nearest to any member. If one entry is left, the
block's sum is all that the round needs. Otherwise, a small kernel compares
the members with the listed entries.

Vectors move once, into their chunk. Each round sends sums per entry to the
driver, whose number depends on the codebooks alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.staging import stage

SCALE = 256
BLOCK_ROWS = 32
CHUNK_VALUES = 1 << 20
HILBERT_BITS = 8
# Squared distances of larger components do not fit 64 bits.
LARGEST = float(1 << 19)

_CHUNKS = "vec_ids array<long>, labels array<{}>, width int, orders binary, values binary, lows binary, highs binary, sums binary"


def is_codable(vector: Column | str, parts: int) -> Column:
    """Whether all components are finite and below ``LARGEST``, and ``parts`` parts of equal width can be cut."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return (F.size(vector) > 0) & (F.size(vector) % parts == 0) & F.forall(vector, lambda x: F.abs(x) < LARGEST)


def hilbert_ranks(points: np.ndarray, bits: int = HILBERT_BITS) -> np.ndarray:
    """The place of each point along a Hilbert curve through the box of all (Skilling's transform).

    With many dimensions only as many lead the curve as fit into 62 bits.
    """
    points = points[:, : 62 // bits]
    low, high = points.min(axis=0), points.max(axis=0)
    axes = ((points - low) * ((1 << bits) - 1) // np.maximum(high - low, 1)).T.copy()
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(axes)):
            up = (axes[i] & q) > 0
            swapped = np.where(up, 0, (axes[0] ^ axes[i]) & (q - 1))
            axes[0] ^= np.where(up, q - 1, swapped)
            axes[i] ^= swapped
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(axes[-1] & q, q - 1, 0)
    axes ^= turn
    rank = np.zeros_like(axes[0])
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            rank = rank << 1 | (axis >> b & 1)
    return rank


class Blocks:
    """A chunk of vectors as flat blocks of neighbours, for each part position in an order of its own."""

    def __init__(self, row: dict, parts: int):
        shape = (parts, -1, row["width"])
        self.n = len(row["vec_ids"])
        self.orders = np.frombuffer(row["orders"], np.int32).reshape(parts, self.n)
        self.values = np.frombuffer(row["values"], np.int32).reshape(parts, -1, BLOCK_ROWS, row["width"]).astype(np.int64)
        self.lows, self.highs, self.sums = (np.frombuffer(row[k], np.int64).reshape(shape) for k in ("lows", "highs", "sums"))
        self.sizes = np.full(self.values.shape[1], BLOCK_ROWS)
        self.sizes[-1] -= len(self.sizes) * BLOCK_ROWS - self.n

    @staticmethod
    def pack(levels: np.ndarray, parts: int) -> dict[str, bytes | int]:
        """The stored form of whole-number vectors. The last block is filled up with its last member."""
        n, width = len(levels), levels.shape[1] // parts
        packed: dict[str, list] = {k: [] for k in ("orders", "values", "lows", "highs", "sums")}
        for part in range(parts):
            points = levels[:, part * width : (part + 1) * width]
            order = np.argsort(hilbert_ranks(points), kind="stable")
            filled = points[np.append(order, np.full(-n % BLOCK_ROWS, order[-1]))]
            starts = np.arange(0, n, BLOCK_ROWS)
            packed["orders"].append(order.astype(np.int32))
            packed["values"].append(filled.astype(np.int32))
            packed["lows"].append(np.minimum.reduceat(filled, starts))
            packed["highs"].append(np.maximum.reduceat(filled, starts))
            packed["sums"].append(np.add.reduceat(points[order], starts))
        return {"width": width} | {k: np.stack(v).tobytes() for k, v in packed.items()}

    def shortlists(self, part: int, book: np.ndarray) -> np.ndarray:
        """For each block, which entries can be nearest to a member: none that the box keeps farther than another."""
        near = far = 0
        for low, high, entry in zip(self.lows[part].T, self.highs[part].T, book.T):
            below, above = entry - low[:, None], high[:, None] - entry
            near = near + np.maximum(0, np.maximum(-below, -above)) ** 2
            far = far + np.maximum(below, above) ** 2
        return near <= far.min(axis=1)[:, None]

    def nearest(self, part: int, book: np.ndarray, listed: np.ndarray) -> np.ndarray:
        """The nearest entry of each block's members; of equally near ones the first."""
        found = np.repeat(listed.argmax(axis=1)[:, None], BLOCK_ROWS, axis=1)
        counts = listed.sum(axis=1)
        for count in np.unique(counts[counts > 1]):
            own = np.flatnonzero(counts == count)
            entries = np.nonzero(listed[own])[1].reshape(-1, count)
            distance = 0
            for axis in range(book.shape[1]):
                distance = distance + (self.values[part, own, :, None, axis] - book[entries, axis][:, None, :]) ** 2
            found[own] = np.take_along_axis(entries, distance.argmin(axis=2), axis=1)
        return found

    def add_to(self, books: np.ndarray, totals: np.ndarray, counts: np.ndarray) -> None:
        """Add the members to the sums and counts of their nearest entries."""
        for part, book in enumerate(books):
            listed = self.shortlists(part, book)
            whole = listed.sum(axis=1) == 1
            entry = listed[whole].argmax(axis=1)
            np.add.at(totals[part], entry, self.sums[part, whole])
            np.add.at(counts[part], entry, self.sizes[whole])
            members = np.arange(BLOCK_ROWS) < self.sizes[:, None]
            members[whole] = False
            entry = self.nearest(part, book, listed)[members]
            np.add.at(totals[part], entry, self.values[part][members])
            np.add.at(counts[part], entry, 1)

    def codes(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry of each vector's parts, and its squared distance from them."""
        codes = np.zeros((self.n, len(books)), np.uint8)
        errors = np.zeros(self.n, np.int64)
        for part, book in enumerate(books):
            entry = self.nearest(part, book, self.shortlists(part, book))
            distance = ((self.values[part] - book[entry]) ** 2).sum(axis=2)
            codes[self.orders[part], part] = entry.ravel()[: self.n]
            errors[self.orders[part]] += distance.ravel()[: self.n]
        return codes, errors


def _stored_blocks(vectors: DataFrame, parts: int, dimensions: int) -> DataFrame:
    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = max(BLOCK_ROWS, CHUNK_VALUES // dimensions)
        held: list[pa.RecordBatch] = []

        def chunk() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            components = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            levels = np.floor(components.astype(np.float64) * SCALE).astype(np.int64).reshape(-1, dimensions)
            row = {"vec_ids": table.column("vec_id"), "labels": table.column("label")}
            row = {k: pa.ListArray.from_arrays([0, len(levels)], v.combine_chunks()) for k, v in row.items()}
            packed = Blocks.pack(levels, parts)
            width = pa.array([packed.pop("width")], pa.int32())
            return pa.record_batch(row | {"width": width} | {k: [v] for k, v in packed.items()})

        for batch in batches:
            while batch.num_rows:
                room = most - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in held) == most:
                    yield chunk()
                    held.clear()
        if held:
            yield chunk()

    return stage(vectors.mapInArrow(chunks, _CHUNKS.format(vectors.schema["label"].dataType.simpleString())), "vector-blocks")


def _refined(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the floor of its members' mean; unused entries stay."""

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                Blocks(row, len(books)).add_to(books, totals, counts)
        place = np.flatnonzero(counts)
        if len(place):
            yield pa.record_batch(
                {
                    "place": np.repeat(place, books.shape[2]),
                    "axis": np.tile(np.arange(books.shape[2]), len(place)),
                    "total": totals.reshape(-1, books.shape[2])[place].ravel(),
                    "n": np.repeat(counts.ravel()[place], books.shape[2]),
                }
            )

    partial = blocks.drop("labels").mapInArrow(sums, "place long, axis long, total long, n long")
    refined = books.reshape(-1, books.shape[2]).copy()
    # One row for each component of the codebooks, however many vectors there are.
    for r in partial.groupBy("place", "axis").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        refined[r["place"], r["axis"]] = r["total"] // r["n"]
    return refined.reshape(books.shape)


def encode_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of each vector, and the codebooks.

    ``vectors`` has vec_id, embedding and label. A component x counts as
    floor(256 * x). ``code`` holds the entry of each part as one byte and
    ``error`` the squared distance from the entries, summed over all parts.
    The codebooks, an array of parts x entries x components, start as the
    parts of the vectors with the smallest vec_ids and are refined ``rounds``
    times. Distances tie to the lower entry.

    Left out are vectors that are null or empty, hold null or non-finite
    components or such of 2**19 or more, cannot be cut into equal parts, or
    are not as long as the one of the smallest vec_id that is left. Rows with
    null or repeated vec_ids keep their own code. Without any vector left, the
    table is empty and the codebooks have no entries.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be from 1 to 256 to fit a byte")
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), "label").where(is_codable("vector", parts))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").first()
    coded = f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, code binary, error long"
    if first is None:
        return vectors.sparkSession.createDataFrame([], coded), np.zeros((parts, 0, 0), np.int64)
    dimensions = len(first["vector"])
    usable = usable.where(F.size("vector") == dimensions)
    seeds = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    levels = np.floor(np.array([r["vector"] for r in seeds], np.float64) * SCALE).astype(np.int64)
    books = np.ascontiguousarray(levels.reshape(len(seeds), parts, -1).transpose(1, 0, 2))
    blocks = _stored_blocks(usable, parts, dimensions)
    for _ in range(rounds):
        books = _refined(blocks, books)

    def codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("labels")
            for i, row in enumerate(batch.drop_columns("labels").to_pylist()):
                found, errors = Blocks(row, parts).codes(books)
                yield pa.record_batch(
                    {
                        "vec_id": pa.array(row["vec_ids"], pa.int64()),
                        "label": labels[i].values,
                        "code": pa.array([c.tobytes() for c in found], pa.binary()),
                        "error": errors,
                    }
                )

    return blocks.mapInArrow(codes, coded), books


def with_group_errors(coded: DataFrame) -> DataFrame:
    """The rows of ``coded`` with ``label_error``: the error summed over all rows of an equal label, nulls together.

    It is null where the sum does not fit a long.
    """
    coded = stage(coded, "vector-codes")
    sums = coded.groupBy(F.col("label").alias("summed_label")).agg(F.try_sum("error").alias("label_error"))
    sums = stage(sums, "label-errors")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("summed_label")), "left").drop("summed_label")
