"""Stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period q, meaning that
words q apart are equal, which no neighbouring word extends. Runs are found
from the suffixes of the word sequence:

- Suffixes are sorted, and the common prefix length (LCP) of neighbours in
  that order is known.
- As in Kruskal's algorithm, the neighbours are united in descending order of
  LCP. A class then holds the positions at which the same words begin.
- Each class keeps its positions in order. When two classes unite at LCP L,
  positions that become neighbours at a distance p of at most L seed a run of
  period p and length p + L. Any smaller period would have put a position
  between them.

Only positions whose next words occur again in the same text can seed a run,
so the rest is left out before sorting. Texts are handled by themselves, in
chunks of bounded size.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.words import Numbering, text_chunks

CHUNK_BYTES = 4 << 20
_FACTOR = np.uint64(0x9FB21C651E98DF25)

RUNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


class SuffixClasses:
    """Classes of equal suffix beginnings, each with its positions in order."""

    def __init__(self, positions: list[int]):
        self.parent = list(range(len(positions)))
        self.members = [[p] for p in positions]

    def find(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def unite(self, a: int, b: int) -> list[tuple[int, int]]:
        """Make two classes one; returns the pairs of positions, one of each, that are now neighbours."""
        a, b = self.find(a), self.find(b)
        if len(self.members[a]) > len(self.members[b]):
            a, b = b, a
        few, many = self.members[a], self.members[b]
        self.parent[a], self.members[a] = b, None
        near = []
        done, end = 0, len(few)
        while done < end:
            # Positions of the small class that fall into one gap of the large one go in together.
            at = bisect_left(many, few[done])
            stop = end if at == len(many) else bisect_left(few, many[at], done)
            if at:
                near.append((many[at - 1], few[done]))
            if at < len(many):
                near.append((few[stop - 1], many[at]))
            many[at:at] = few[done:stop]
            done = stop
        return near


def _recurring(words: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Positions whose next ``width`` words occur again in the same text, and those up to ``width`` after them.

    Where two suffixes agree for longer, what follows is thus always among
    the positions. A few more may be.
    """
    n = max(0, len(words) - width + 1)
    hashes = text[:n].astype(np.uint64)
    for i in range(width):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _FACTOR + words[i : i + n].astype(np.uint64)
    hashes = (hashes ^ (hashes >> np.uint64(29))) * _FACTOR
    at = np.flatnonzero(text[:n] == text[width - 1 :][:n])
    order = np.argsort(hashes[at])
    same = np.diff(hashes[at[order]]) == 0
    change = np.zeros(len(words) + 1, np.int32)
    change[at[order[:-1][same]]] = 1
    change[at[order[1:][same]]] = 1
    reached = np.cumsum(change)
    reached[width + 1 :] -= reached[: -width - 1].copy()
    return np.flatnonzero(reached[:-1])


def _sorted_suffixes(words: np.ndarray, text: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions ``at`` in order of their suffixes, and the LCP of each with the next one.

    Ranks of the next ``width`` words are doubled in reach until all differ.
    """
    end = len(words)
    words = np.append(words, np.full(width, -1 - end))
    place = np.full(end + 1, -1, np.int64)
    place[at] = np.arange(len(at))
    rank = text[at].astype(np.int64)
    for i in range(width):
        rank = np.unique(rank * (1 << 32) + (words[at + i] + (1 << 31)), return_inverse=True)[1]
    ranks, reach = [rank], [width]
    while rank.max() + 1 < len(at):
        later = place[np.minimum(at + reach[-1], end)]
        # A suffix without a later position already differs from all others.
        rank = np.unique(rank * (len(at) + 1) + np.where(later >= 0, rank[later], len(at)), return_inverse=True)[1]
        ranks.append(rank)
        reach.append(2 * reach[-1])
    order = np.argsort(rank)
    left, right = at[order[:-1]].copy(), at[order[1:]].copy()
    start = left.copy()
    for rank, step in zip(ranks[::-1], reach[::-1]):
        a, b = place[np.minimum(left, end)], place[np.minimum(right, end)]
        same = (a >= 0) & (b >= 0) & (rank[a] == rank[b])
        left[same] += step
        right[same] += step
    open_ = np.ones(len(left), bool)
    for _ in range(width - 1):
        open_ &= words[np.minimum(left, end)] == words[np.minimum(right, end)]
        left[open_] += 1
        right[open_] += 1
    return at[order], left - start


def word_runs(texts: list[np.ndarray], min_length: int = 6, min_repeats: int = 4) -> np.ndarray:
    """Rows (text, start, length, period) of all runs in texts of numbered words, sorted.

    A run has at least ``min_length`` words and ``min_repeats`` periods.
    """
    if min_repeats < 2:
        raise ValueError("min_repeats must be 2 or more")
    # No run that is long enough has a shorter common prefix of its first two periods.
    width = min(max(min_length - p, (min_repeats - 1) * p) for p in range(1, max(min_length, 2)))
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    # Each text is followed by a number of its own, which equals no word.
    words = np.concatenate([x for i, t in enumerate(texts) for x in (t, [-1 - i])]).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    at = _recurring(words, text, width)
    if not len(at):
        return np.zeros((0, 4), np.int64)
    suffixes, common = _sorted_suffixes(words, text, at, width)
    edges = np.flatnonzero(common >= width)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    classes = SuffixClasses(suffixes.tolist())
    found = []
    for edge, lcp in zip(edges.tolist(), common[edges].tolist()):
        for i, j in classes.unite(edge, edge + 1):
            period = j - i
            if period * (min_repeats - 1) <= lcp and period + lcp >= min_length and words[i - 1] != words[j - 1]:
                found.append((i, period + lcp, period))
    runs = np.array(found, np.int64).reshape(-1, 3)
    runs = np.column_stack([text[runs[:, 0]], runs])
    runs[:, 1] -= starts[runs[:, 0]]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def find_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(doc_id, n_words, runs, collapsed): the runs of each document's whole text, and the text without repeats.

    Words lie between ASCII white space and are numbered from 0. ``runs`` is
    sorted by start, then period. ``collapsed`` joins the words by single
    spaces and leaves out those that a run contains after its first period. A
    null text counts as empty: no words, no runs and an empty ``collapsed``.
    Every row is handled by itself, so null and repeated doc_ids keep their
    own rows; other columns are not read.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, limit=chunk_bytes):
            numbers = Numbering()
            split = [(t or "").encode().split() for t in chunk.column("text").to_pylist()]
            n_words = pa.array([len(s) for s in split], pa.int64())
            runs = word_runs([numbers.of(s) for s in split], min_length, min_repeats)
            cuts = np.searchsorted(runs[:, 0], np.arange(len(split) + 1))
            for i in np.unique(runs[:, 0]).tolist():
                change = np.zeros(len(split[i]) + 1, np.int64)
                _, start, length, period = runs[cuts[i] : cuts[i + 1]].T
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                split[i] = [split[i][k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            fields = [pa.array(runs[:, k]) for k in (1, 2, 3)]
            values = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
            yield pa.record_batch(
                {
                    "doc_id": chunk.column("doc_id"),
                    "n_words": n_words,
                    "runs": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values),
                    "collapsed": pa.array([b" ".join(s).decode() for s in split], pa.string()),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, RUNS)
