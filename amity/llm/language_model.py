"""Text probabilities from a weighted backoff automaton of word n-grams.

The states of the automaton are contexts: up to ``len(PRIORS)`` words in a row
that training texts have, and the empty context. An arc leads from a context
to the next word and carries its smoothed probability. Where a state has no
arc for the next word, its failure arc leads to the state of one word less and
costs its weight; failure arcs chain until a state has the word. One pass from
left to right follows the arcs, goes on from the longest context that the text
then ends in, and adds up the logarithms.

Smoothing gives each context h a prior number of further observations, spread
as in the context h' that lacks its first word. The empty context has add-one
estimates:

    p(w) = (c(w) + 1) / (N + V + 1)
    p(w | h) = (c(h w) + prior * p(w | h')) / (c(h) + prior)

which makes the failure arc of h worth prior / (c(h) + prior).

The automaton of a large corpus fits in no single memory, so it is never put
together. Documents are encoded in blocks. Each block asks for the counts of
its own n-grams; the questions of all blocks meet by ranges of n-gram hashes,
where the counts are summed and sent back; and each block builds just the part
of the automaton that its texts can reach. Every block names an n-gram once,
so frequent words make no task larger, and there are as many ranges as keep
each at a bounded number of n-grams.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.staging import stage
from amity.llm.words import Numbering, ascii_lower_words, text_chunks
from amity.sources.tables import new_folder

# For contexts of one word, two words and so on.
PRIORS = (30.0, 5.0, 5.0)
BLOCK_BYTES = 8 << 20
RANGE_TOKENS = 2 << 20
# Words have hashes of 64 bits. Those of longer n-grams have log2(tokens) + this many bits, so that one in 2 ** this
# shares its hash with another n-gram of the corpus.
SPARE_BITS = 24

# The end token; no word contains a space. It also stands before the first word of a text.
END = b" "
_MIX = np.uint64(0x9E3779B97F4A7C15)

_BLOCKS = "block string, doc_ids array<long>, held_out array<boolean>, doc_ends array<long>, words binary, hashes binary"
_QUESTIONS = "shortest int, range int, block string, ngrams array<binary>, counts array<binary>"
_ANSWERS = "shortest int, range int, block string, counts array<binary>, tokens long, types long"


def is_held_out(doc_id: int | None, folds: int = 7, held_out_fold: int = 2) -> bool:
    """Whether a document is kept out of training, by the CRC-32 of its doc_id as text."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == held_out_fold


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers with their bytes grouped by place, so that they compress well."""
    return zlib.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _encoded_blocks(docs: DataFrame, folds: int, held_out_fold: int) -> DataFrame:
    """Texts as word numbers, in blocks that each have a word list of their own."""

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ids, encoded, size = Numbering({END: 0}), [], [], 0

        def block() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
            return pa.record_batch(
                {
                    "block": [uuid.uuid4().hex],
                    "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                    "held_out": pa.array([[is_held_out(i, folds, held_out_fold) for i in ids]], pa.list_(pa.bool_())),
                    "doc_ends": pa.array([np.cumsum([len(e) for e in encoded])], pa.list_(pa.int64())),
                    "words": [_pack(np.concatenate(encoded))],
                    "hashes": [hashes.tobytes()],
                }
            )

        for chunk in text_chunks(batches, limit=BLOCK_BYTES // 4):
            ids += chunk.column("doc_id").to_pylist()
            encoded += [words.of([*ascii_lower_words(t), END]) for t in chunk.column("text").to_pylist()]
            size += chunk.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield block()
                words, ids, encoded, size = Numbering({END: 0}), [], [], 0
        if ids:
            yield block()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(blocks, _BLOCKS)


def _dealt_by_block(blocks: DataFrame) -> DataFrame:
    """``blocks`` stored in buckets, so that their answers come to them and they are never shuffled."""
    spark = blocks.sparkSession
    name = f"encoded_blocks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks.write.bucketBy(buckets, "block").option("path", new_folder(spark, "encoded-blocks")).saveAsTable(name, format="parquet")
    stored = spark.table(name)
    # The files stay; only the name goes.
    spark.sql(f"DROP TABLE {name}")
    return stored


@contextmanager
def _freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """What is written within lets go of its shuffle files at once; it will be read back, not computed again."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


class Block:
    """One block's tokens and its n-grams of each length, in order of their hashes.

    ``inside[k]`` says of each token whether the n-gram of k + 1 tokens that it
    ends lies within its text, and ``at[k]`` which n-gram that is. N-grams of
    fewer than ``shortest`` tokens are left out.
    """

    def __init__(self, row: dict, bits: list[int], shortest: int = 1):
        self.doc_ids, self.held_out = row["doc_ids"], np.array(row["held_out"], bool)
        self.ends = np.array(row["doc_ends"], np.int64)
        self.starts = np.append(0, self.ends[:-1])
        hashes = np.frombuffer(row["hashes"], np.uint64)
        token = hashes[_unpack(row["words"], np.int32)]
        place = (np.arange(len(token)) - np.repeat(self.starts, self.ends - self.starts)).astype(np.int32)
        self.ngrams, self.at, self.inside = [], [], []
        ending = token
        for order, kept in enumerate(bits, 1):
            if order > 1:
                before = np.append(hashes[:1], ending[:-1])
                if order == 2:
                    before[self.starts] = hashes[0]
                ending = (before * _MIX ^ (before >> np.uint64(31))) + token
                ending = (ending ^ (ending >> np.uint64(32))) * _MIX
            if order < shortest:
                continue
            inside = place >= order - 2
            distinct, at = np.unique(ending[inside] >> np.uint64(64 - kept), return_inverse=True)
            self.ngrams.append(distinct)
            self.at.append(at.astype(np.int32))
            self.inside.append(inside)
        if shortest == 1:
            self.end_at = int(np.searchsorted(self.ngrams[0], hashes[0] >> np.uint64(64 - bits[0])))

    def training_counts(self) -> list[np.ndarray]:
        """How often each n-gram occurs in the block's training documents, by length."""
        used = np.repeat(~self.held_out, self.ends - self.starts)
        return [np.bincount(at[used[i]], minlength=len(n)) for at, i, n in zip(self.at, self.inside, self.ngrams)]

    def cuts(self, ranges: int, bits: list[int]) -> list[np.ndarray]:
        """Where each of the ranges of equal width begins in the n-grams, by length."""
        bounds = [np.array([(i << b) // ranges for i in range(ranges)], np.uint64) for b in bits]
        return [np.append(np.searchsorted(n, b), len(n)) for n, b in zip(self.ngrams, bounds)]

    def traverse(self, counts: list[np.ndarray], tokens: int, types: int, priors: tuple[float, ...]) -> dict:
        """Follow the automaton through all texts, given the counts of the block's n-grams.

        ``p`` is what the next word is worth in the state of each length, from
        the empty context up. Where a context lacks the word, that is its
        failure arc's weight times the worth in the next shorter one; where
        the context is unknown, its failure arc is free.
        """
        seen = counts[0][self.at[0]]
        p = (seen + 1) / (tokens + types + 1)
        base, known = np.log10(p), seen > 0
        for order, prior in enumerate(priors, 1):
            context = np.append(0, seen[:-1])
            if order == 1:
                context[self.starts] = counts[0][self.end_at]
            inside = self.inside[order]
            seen = np.zeros(len(p), np.int64)
            seen[inside] = counts[order][self.at[order]]
            p = np.where(inside, (seen + prior * p) / (context + prior), p)
        return {
            "doc_id": pa.array(self.doc_ids, pa.int64()),
            "held_out": pa.array(self.held_out),
            "n_tokens": pa.array(self.ends - self.starts, pa.int64()),
            "n_known": pa.array(np.add.reduceat(known.astype(np.int64), self.starts)),
            "train_tokens": pa.array(np.full(len(self.starts), tokens, np.int64)),
            "base_score": pa.array(np.add.reduceat(base, self.starts)),
            "score": pa.array(np.add.reduceat(np.log10(p), self.starts)),
        }


def _questions(blocks: DataFrame, ranges: int, bits: list[int], shortest: int) -> DataFrame:
    """Each block's n-grams of ``shortest`` tokens or more with its own training counts, by range of hashes."""

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            block = Block(row, bits, shortest)
            own = list(zip(block.ngrams, block.training_counts(), block.cuts(ranges, bits[shortest - 1 :])))
            yield pa.record_batch(
                {
                    "shortest": pa.array([shortest] * ranges, pa.int32()),
                    "range": pa.array(range(ranges), pa.int32()),
                    "block": [row["block"]] * ranges,
                    "ngrams": [[_pack(np.diff(n[c[r] : c[r + 1]], prepend=np.uint64(0))) for n, _, c in own] for r in range(ranges)],
                    "counts": [[_pack(k[c[r] : c[r + 1]]) for _, k, c in own] for r in range(ranges)],
                }
            )

    return blocks.mapInArrow(ask, _QUESTIONS)


def _answer(questions: pa.Table) -> pa.Table:
    """Sums of one range's counts for each block, in the order in which it asked.

    The first answer also carries the range's number of training tokens and
    of distinct words among them.
    """
    n = questions.num_rows
    answers, words = [[] for _ in range(n)], None
    for ngrams, counts in zip(zip(*questions.column("ngrams").to_pylist()), zip(*questions.column("counts").to_pylist())):
        ngrams = [np.cumsum(_unpack(x, np.uint64), dtype=np.uint64) for x in ngrams]
        distinct, at = np.unique(np.concatenate(ngrams), return_inverse=True)
        sums = np.zeros(len(distinct), np.int64)
        np.add.at(sums, at, np.concatenate([_unpack(x, np.int64) for x in counts]))
        words = sums if words is None else words
        for answer, own in zip(answers, np.split(at, np.cumsum([len(x) for x in ngrams])[:-1])):
            answer.append(_pack(sums[own]))
    return pa.table(
        {
            "shortest": questions.column("shortest"),
            "range": questions.column("range"),
            "block": questions.column("block"),
            "counts": pa.array(answers, pa.list_(pa.binary())),
            "tokens": pa.array([int(words.sum())] + [0] * (n - 1), pa.int64()),
            "types": pa.array([int((words > 0).sum())] + [0] * (n - 1), pa.int64()),
        }
    )


def score_documents(
    docs: DataFrame,
    priors: tuple[float, ...] = PRIORS,
    folds: int = 7,
    held_out_fold: int = 2,
    range_tokens: int = RANGE_TOKENS,
) -> DataFrame:
    """Log10 probabilities of all whole texts under a model of the training documents.

    (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).
    Tokens are the words between ASCII white space, A-Z lower-cased, and one
    end token per text; a null or empty text is the end token alone.
    ``base_score`` is the probability under the empty context only. There is
    a prior for each length of context. Documents are held out by a fold of
    their doc_id; those without one are trained on. Every input row gives one
    row. N-grams are told apart by hashes (see ``SPARE_BITS``). A range of hashes holds the n-grams of about ``range_tokens`` tokens.
    """
    blocks = _dealt_by_block(_encoded_blocks(docs, folds, held_out_fold))
    size = blocks.agg(F.sum(F.element_at("doc_ends", -1))).first()[0] or 1
    bits = [64] + [min(64, size.bit_length() + SPARE_BITS)] * len(priors)
    ranges = -(-size // range_tokens)

    def sums(bits: list[int], shortest: int) -> DataFrame:
        with _freed_shuffles(docs.sparkSession):
            return stage(_questions(blocks, ranges, bits, shortest).groupBy("range").applyInArrow(_answer, _ANSWERS), "ngram-counts")

    # In two steps, so that the questions of both never lie on disk together.
    answers = sums(bits[:2], 1)
    tokens, types = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    if len(bits) > 2:
        answers = answers.unionByName(sums(bits, 3))

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        (row,) = texts.to_pylist()
        counts = counts.sort_by([("shortest", "ascending"), ("range", "ascending")]).column("counts").to_pylist()
        steps = counts[:ranges], counts[ranges:]
        sums = [np.concatenate([_unpack(x, np.int64) for x in own]) for step in steps for own in zip(*step)]
        return pa.table(Block(row, bits).traverse(sums, tokens, types, priors))

    return (
        blocks.groupBy("block")
        .cogroup(answers.select("block", "shortest", "range", "counts").groupBy("block"))
        .applyInArrow(
            score,
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )
