"""Helpers for tasks that handle the words of many texts at once.

Corpora repeat their words, so work per distinct word is done once per
chunk of texts. Chunks are bounded in bytes, which bounds the memory of a
task whatever the size of its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

CHUNK_BYTES = 16 << 20


class Numbering(dict):
    """Numbers keys 0, 1, 2, ... in the order they are first looked up."""

    def __missing__(self, key):
        n = self[key] = len(self)
        return n

    def of(self, keys: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int32, len(keys))


def ascii_lower_words(text: str | None) -> list[bytes]:
    """The runs of characters other than ASCII white space, with A-Z lower-cased."""
    return text.encode().lower().split() if text else []


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows again, in slices whose texts hold about ``limit`` bytes at most.

    A single longer text is a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])


def encode_texts(
    texts: list[str | None], encode: Callable[[list[str]], list[np.ndarray]], pattern: regex.Pattern
) -> Iterator[np.ndarray]:
    """The token ids of each text; none for a null or empty one.

    ``pattern`` splits the texts into pieces, as tokenizers do, and ``encode``
    gets each distinct piece once. No piece goes on past a space after another
    character. So texts are first cut before such spaces, which is fast, and
    only the distinct segments are split by the pattern.
    """
    segments = Numbering()
    numbered = []
    for text in texts:
        first, *later = (text or "").split(" ")
        numbered.append(segments.of([(first,), *later]))  # the first segment alone has no space before it
    written = [s[0] if isinstance(s, tuple) else f" {s}" for s in segments]
    ends_blank = np.array([s[-1:].isspace() for s in written])
    # White space before a space belongs with it; texts that have any are split as a whole.
    whole = {i: pattern.findall(texts[i]) for i, n in enumerate(numbered) if ends_blank[n[:-1]].any()}
    split = [pattern.findall(s) for s in written]
    pieces = list(dict.fromkeys(chain(chain.from_iterable(split), chain.from_iterable(whole.values()))))
    packed = dict(zip(pieces, (ids.tobytes() for ids in encode(pieces))))
    of_segment = [b"".join(map(packed.__getitem__, s)) for s in split]
    for i, numbers in enumerate(numbered):
        parts = map(packed.__getitem__, whole[i]) if i in whole else map(of_segment.__getitem__, numbers.tolist())
        yield np.frombuffer(b"".join(parts), np.uint32)
