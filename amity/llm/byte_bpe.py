"""Byte-level BPE encoding by corpus-level merge replay, and decoding.

Ids are those that the vocabulary's ranks define: each match of the split
pattern is encoded on its own by joining, again and again, the neighbours
whose joint bytes have the lowest rank.

Instead of searching each word for its next merge, a task replays the merges
over all distinct words of a chunk of texts at once. An inverted index lists
for each merge the places where its pair stands. Merges run in rank order; a
merge visits its places, joins the pair and enters the two new pairs beside
it in the index, so nothing else is looked at again.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from amity.llm.words import CHUNK_BYTES, encode_texts, text_chunks

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SHIFT = 32


def parse_ranks(content: bytes) -> list[bytes]:
    """The tokens of a rank file in order of their ids.

    Each line holds a token in base 64 and its rank, which is also its id.
    """
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, content.splitlines())}
    return [ranks[i] for i in range(len(ranks))]


class MergeReplay:
    """Encodes sets of words with the merges of one vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ids = {t: i for i, t in enumerate(tokens)}
        ids = self.ids
        self.merged = {
            ids[t[:i]] << _SHIFT | ids[t[i:]]: n
            for n, t in enumerate(tokens)
            for i in range(1, len(t))
            if t[:i] in ids and t[i:] in ids
        }
        keys = np.fromiter(self.merged.keys(), np.int64, len(self.merged))
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], np.fromiter(self.merged.values(), np.int64, len(keys))[order]
        self._byte_ids = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int64)

    def encode(self, pieces: list[str]) -> list[np.ndarray]:
        """The ids of each piece of text."""
        words = [p.encode() for p in pieces]
        known = [self.ids.get(w) for w in words]
        open_words = [w for w, k in zip(words, known) if k is None]
        replayed = iter(self._replay(open_words) if open_words else ())
        return [next(replayed) if k is None else np.array([k], np.uint32) for k in known]

    def _replay(self, words: list[bytes]) -> list[np.ndarray]:
        # Symbols of all words in a row, each word followed by -1. Pairs with -1 have no merge.
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        start = self._byte_ids[np.frombuffer(b"\0".join(words) + b"\0", np.uint8)]
        start[ends] = -1
        ranks, places = self._index(start)
        symbols = array("q", start.tobytes())
        after = array("q", range(1, len(start) + 1))
        before = array("q", range(-1, len(start) - 1))
        later = defaultdict(list)
        out_of_order = set()
        merge = self.merged.get
        for rank in range(len(self.tokens)):
            here = places[ranks[rank] : ranks[rank + 1]].tolist()
            if rank in later:
                here = sorted(here + later.pop(rank))
            for i in here:
                j = after[i]
                if merge(symbols[i] << _SHIFT | symbols[j]) != rank or symbols[i] < 0:
                    continue  # another merge took one of the two
                k = after[j]
                symbols[i], symbols[j] = rank, -1
                after[i] = k
                before[k] = i
                right = merge(rank << _SHIFT | symbols[k])
                if right is not None:
                    later[right].append(i)
                    if right < rank:
                        out_of_order.add(i)
                h = before[i]
                if h >= 0 and symbols[h] >= 0:
                    left = merge(symbols[h] << _SHIFT | rank)
                    if left is not None:
                        later[left].append(h)
                        if left < rank:
                            out_of_order.add(i)
        found = np.frombuffer(symbols, np.int64)
        kept = found >= 0
        parts = np.split(found[kept].astype(np.uint32), np.cumsum(kept)[ends[:-1]])
        # A merge may make a pair of lower rank than its own. Its turn is over, so such rare words start anew.
        for w in {int(np.searchsorted(ends, i)) for i in out_of_order}:
            parts[w] = self._one_by_one(words[w])
        return parts

    def _index(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all pairs that have a merge, by rank, and where each rank's places begin."""
        pairs = np.where(symbols[:-1] < 0, -1, symbols[:-1] << _SHIFT | symbols[1:])
        at = np.minimum(np.searchsorted(self._keys, pairs), len(self._keys) - 1)
        places = np.flatnonzero(self._keys[at] == pairs)
        ranks = self._ranks[at[places]]
        order = np.argsort(ranks, kind="stable")
        return np.searchsorted(ranks[order], np.arange(len(self.tokens) + 1)), places[order]

    def _one_by_one(self, word: bytes) -> np.ndarray:
        ids = [int(self._byte_ids[b]) for b in word]
        while len(ids) > 1:
            ranks = [self.merged.get(a << _SHIFT | b, len(self.tokens)) for a, b in zip(ids, ids[1:])]
            rank = min(ranks)
            if rank == len(self.tokens):
                break
            i = ranks.index(rank)
            ids[i : i + 2] = [rank]
        return np.array(ids, np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def round_trip_digests(
    docs: DataFrame, rank_file: str, split_pattern: str = SPLIT_PATTERN, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of each document's whole text.

    The digests are those of the ids as little-endian unsigned 32-bit
    integers and of the bytes that the ids decode to. A null text counts as
    empty: no tokens, digests of nothing. Every row is encoded by itself, so
    rows with null or repeated doc_ids keep their own result.
    """
    tokens = _read_ranks(rank_file)

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pattern = MergeReplay(tokens), regex.compile(split_pattern)
        for chunk in text_chunks(batches, limit=chunk_bytes):
            counts, ids_sha, text_sha = [], [], []
            for ids in encode_texts(chunk.column("text").to_pylist(), encoder.encode, pattern):
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(ids.astype("<u4")).hexdigest())
                text_sha.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
            yield pa.record_batch(
                {
                    "doc_id": chunk.column("doc_id").cast(pa.int64()),
                    "n_tokens": pa.array(counts, pa.int64()),
                    "ids_sha256": ids_sha,
                    "decoded_sha256": text_sha,
                }
            )

    return docs.select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encode_documents(
    docs: DataFrame, rank_file: str, split_pattern: str = SPLIT_PATTERN, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """(doc_id, token_ids): the ids of each document's whole text, an empty list for a null text."""
    tokens = _read_ranks(rank_file)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pattern = MergeReplay(tokens), regex.compile(split_pattern)
        for chunk in text_chunks(batches, limit=chunk_bytes):
            ids = list(encode_texts(chunk.column("text").to_pylist(), encoder.encode, pattern))
            ends = np.cumsum([0, *map(len, ids)])
            values = pa.array(np.concatenate(ids).astype(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield pa.record_batch({"doc_id": chunk.column("doc_id").cast(pa.int64()), "token_ids": lists})

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, text) of documents given as (doc_id, token_ids); null lists give null texts."""
    tokens = _read_ranks(rank_file)

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                None if ids is None else b"".join(map(tokens.__getitem__, ids)).decode("utf-8", "replace")
                for ids in batch.column("token_ids").to_pylist()
            ]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "token_ids").mapInArrow(decoded, "doc_id long, text string")


def _read_ranks(rank_file: str) -> list[bytes]:
    """Read once on the driver; a vocabulary has a fixed size and travels with the tasks."""
    with open(rank_file, "rb") as f:
        return parse_ranks(f.read())
