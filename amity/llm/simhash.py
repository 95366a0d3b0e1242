"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Each text becomes a 64-bit fingerprint: a bit is set if more than half of
the text's shingle hashes have it set. Texts whose fingerprints differ in at
most ``max_bits`` bits are linked, and linked texts form groups.

The index finds all links without comparing all fingerprints. Its upper
nodes hold the fingerprints that share one masked bit pattern: the 64 bits
are cut into ``4 * max_bits`` blocks and a node fixes all but ``max_bits`` of
them, so two fingerprints within the distance always meet in some node. A
node leaves at most 16 or so bits free, which bounds its size whatever the
input. Spark deals the nodes out; inside a node the fingerprints lie in Gray
order, where neighbours differ in few bits. Runs of them become lower nodes
that keep the bits all their members share, and two runs are compared only
while the differences of their shared bits stay within ``max_bits``.

Only distinct fingerprints enter the index, and one has a bounded number of
others within the distance, so large groups of copies add no pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.staging import row_key, stage
from amity.llm.words import ascii_lower_words
from amity.operators.components import connected_components

HASH_SEED = 42
LEAF = 32

# Row v holds the eight bits of byte value v, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACES = np.arange(8) * 256


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned fingerprint of one text; 0 for a text without words."""
    words = ascii_lower_words(text)
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in map(b" ".join, shingles)], dtype="<u8")
    by_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES).ravel(), minlength=2048)
    set_bits = (by_byte.reshape(8, 256) @ _BITS).ravel()
    majority = np.packbits(set_bits * 2 > len(hashes), bitorder="little")
    return int(majority.view("<u8")[0])


def fingerprint_column(text: Column | str, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a long with the same 64 bits."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        values = [text_fingerprint(t, shingle_words) for t in texts]
        return pd.Series(np.array(values, dtype=np.uint64).view(np.int64))

    return fingerprints(text)


def gray_rank(value: Column) -> Column:
    """The position of a 64-bit value in Gray order, shifted to sort as a signed long."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value.bitwiseXOR(F.lit(-(1 << 63)))


def node_masks(max_bits: int) -> list[int]:
    """Bit masks of the upper nodes, as signed longs.

    Each leaves ``max_bits`` of ``4 * max_bits`` blocks free. Values that
    differ in at most ``max_bits`` bits agree under at least one mask.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")
    cuts = [64 * i // (4 * max_bits) for i in range(4 * max_bits + 1)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = [((1 << 64) - 1) ^ sum(free) for free in combinations(blocks, max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _close_runs(members: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs (a, b), a < b, of runs of ``LEAF`` members that may hold links.

    Runs are paired up into ever larger groups. The search starts with the
    group of all and goes down, dropping two groups as soon as the bits that
    are fixed in both differ in more than ``max_bits`` places.
    """
    starts = np.arange(0, len(members), LEAF)
    levels = [(np.bitwise_and.reduceat(members, starts), np.bitwise_or.reduceat(members, starts))]
    while len(levels[-1][0]) > 1:
        ones, any_ = levels[-1]
        pairs = np.arange(0, len(ones), 2)
        levels.append((np.bitwise_and.reduceat(ones, pairs), np.bitwise_or.reduceat(any_, pairs)))
    a = b = np.zeros(1, np.int64)
    for ones, any_ in levels[-2::-1]:
        a, b = (np.concatenate([2 * a + i for i, _ in _CHILDREN]), np.concatenate([2 * b + j for _, j in _CHILDREN]))
        keep = (a <= b) & (b < len(ones))
        a, b = a[keep], b[keep]
        fixed = ~((ones[a] ^ any_[a]) | (ones[b] ^ any_[b]))
        near = np.bitwise_count((ones[a] ^ ones[b]) & fixed) <= max_bits
        found = np.unique(np.stack([a[near], b[near]], axis=1), axis=0)
        a, b = found[:, 0], found[:, 1]
    return np.stack([a, b], axis=1)[a < b]


_CHILDREN = ((0, 0), (0, 1), (1, 0), (1, 1))


def _links(level: np.ndarray, pattern: np.ndarray, value: np.ndarray, masks: np.ndarray, max_bits: int):
    """Linked values of whole nodes, each link at the first level whose mask it fits."""
    new = np.ones(len(value), bool)
    new[1:] = (level[1:] != level[:-1]) | (pattern[1:] != pattern[:-1])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(value)))
    place = np.arange(len(value)) - np.repeat(first, size)
    run = np.cumsum(new) * (1 << 40) + place // LEAF
    left, right = [], []
    for shift in range(1, min(LEAF, int(size.max()))):
        i = np.flatnonzero(run[shift:] == run[:-shift])
        i = i[np.bitwise_count(value[i] ^ value[i + shift]) <= max_bits]
        left.append(i)
        right.append(i + shift)
    for start, n in zip(first[size > LEAF], size[size > LEAF]):
        members = value[start : start + n]
        for a, b in _close_runs(members, max_bits) * LEAF:
            near = np.bitwise_count(members[a : a + LEAF, None] ^ members[None, b : b + LEAF]) <= max_bits
            i, j = np.nonzero(near)
            left.append(start + a + i)
            right.append(start + b + j)
    if not left:
        return value[:0], value[:0]
    i, j = np.concatenate(left), np.concatenate(right)
    first_fit = np.argmax(((value[i] ^ value[j])[:, None] & masks[None, :]) == 0, axis=1)
    own = first_fit == level[i]
    return value[i[own]], value[j[own]]


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Every pair (src, dst) of distinct fingerprints within ``max_bits`` bits, once.

    ``fingerprints`` has a long column ``fingerprint`` without repeats.
    """
    masks = node_masks(max_bits)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = np.array(masks, dtype=np.int64).view(np.uint64)
        held = None
        for batch in batches:
            rows = [batch.column(i).to_numpy() for i in range(3)]
            held = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
            level, pattern, value = held
            other = np.flatnonzero((level != level[-1]) | (pattern != pattern[-1])) if len(level) else []
            if len(other):
                cut = other[-1] + 1
                yield found(level[:cut], pattern[:cut], value[:cut], levels)
                held = [x[cut:] for x in held]
        if held is not None and len(held[0]):
            yield found(*held, levels)

    def found(level, pattern, value, levels) -> pa.RecordBatch:
        a, b = _links(level, pattern, value.view(np.uint64), levels, max_bits)
        return pa.record_batch({"src": a.view(np.int64), "dst": b.view(np.int64)})

    value = F.col("fingerprint")
    return (
        fingerprints.select(
            F.posexplode(F.array(*[value.bitwiseAND(F.lit(m)) for m in masks])).alias("level", "pattern"),
            value,
            gray_rank(value).alias("gray"),
        )
        .repartition("level", "pattern")
        .sortWithinPartitions("level", "pattern", "gray")
        .select("level", "pattern", "fingerprint")
        .mapInArrow(search, "src long, dst long")
    )


def _first_of_groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, first): the least ``id`` of each fingerprint's group, from rows (id, fingerprint).

    Tables are stored before they are joined, so that the fingerprints of a
    very large group can be split over tasks.
    """
    distinct = stage(marked.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    linked = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(linked.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("component")
    )
    grouped = stage(grouped, "linked-fingerprints")
    names = stage(grouped.groupBy("component").agg(F.min("id").alias("first")), "group-names")
    return stage(grouped.join(names, "component").select("fingerprint", "first"), "fingerprint-groups")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id): the near-duplicate group of each document.

    ``component_id`` is the smallest doc_id that links reach, the document
    itself included. Texts are compared in whole; null and empty texts and
    texts without words have fingerprint 0 and are linked like any other.
    Every input row gives one row. Rows without a doc_id take part, but
    cannot name a group; a group of nothing else has a null component_id.
    """
    marked = stage(docs.select(F.col("doc_id").alias("id"), fingerprint_column("text", shingle_words).alias("fingerprint")), "fingerprints")
    return marked.join(_first_of_groups(marked, max_bits), "fingerprint").select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first").alias("component_id"),
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one of the smallest doc_id.

    All columns stay. Different texts that share a doc_id are different
    documents, and documents without a doc_id stay only if their group has no
    other. Of rows that are given more than once, one stays.
    """
    # A column of the input may have any name, so the key gets one that none has.
    key = max(["row", *docs.columns], key=len) + "_key"
    named = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row_key(docs).alias("key"))
    marked = stage(docs.select(named.alias("id"), fingerprint_column("text", shingle_words).alias("fingerprint")), "fingerprints")
    chosen = _first_of_groups(marked, max_bits).select(F.col("first.key").alias(key)).distinct()
    kept = docs.withColumn(key, row_key(docs)).join(stage(chosen, "kept-documents").hint("merge"), key, "left_semi")
    return kept.dropDuplicates([key]).select(docs.columns)
