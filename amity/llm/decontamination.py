"""Documents that hold benchmark questions, also with other numbers and names.

Texts become templates: numbers, names and units are replaced by typed
placeholders, everything else is lower-cased. Windows of consecutive template
words are hashed, and the hashes of documents and benchmark items are joined.
So a question still matches after someone changed its numbers or names.

A template alone says little where it is mostly placeholders. The values in
the slots must therefore be consistent: over all windows of one occurrence of
an item, each value in the item stands for one value in the document and the
other way round. A document may hold an item twice with different values.

Texts are read in three ways, and an item is found if one of them finds it. A
name that begins a sentence looks like any other first word, so one reading
takes such words as ordinary ones and another takes them as names. The third
has no placeholders: it finds exact copies in any case, also of items that are
mostly numbers or names. Items shorter than a window are looked up whole, and
very short ones only as sentences of their own.

The windows of documents never leave their task unless a bit filter of fixed
size says that the benchmark may have them. The join decides; the filter only
saves moving the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.staging import row_key, stage
from amity.llm.words import Numbering, text_chunks

WINDOW_WORDS = 8
MIN_LITERALS = 5
FILTER_BITS = 24
# Shorter items, in bytes without white space, could be part of an everyday phrase. They count where they stand as
# a sentence or line of their own, and not at all if they are a single word.
SHORT_ITEM_BYTES = 12
_SENTENCE = np.uint64(0x2545F4914F6CDD1D)

# Units of measure and money, as they stand after a number.
UNITS = frozenset(
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer"
    " kilometers kilometre kilometres mg g kg t lb lbs oz gram grams kilogram kilograms ton tons pound pounds"
    " ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days"
    " week weeks month months year years % percent degrees k mph kph km/h usd eur gbp dollar dollars cent cents"
    " euro euros".split()
)

_NUMBER = re.compile(r"[$€£]?[+-]?\d[\d.,:/]*%?")
_NAME = re.compile(r"[^\W\d_][^\W\d_]*(?:['-][^\W\d_]+)*")
LINE_END = "\0"
_EDGES = LINE_END + ".,;:!?\"'()[]{}<>*#&|“”‘’«»…。，、；：？！（）「」『』《》【】"
# Scripts that put no spaces between words; each of their characters counts as a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3001-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

_SLOT_HASHES = np.array([0, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
LITERAL, NUMBER, UNIT, NAME = range(4)
_FACTOR = 0x9FB21C651E98DF25
READINGS = PLAIN, NAMES_FIRST, EXACT = range(3)


def classify(word: str) -> tuple[str, int, bool]:
    """(value, kind, ends_sentence) of a word between white space.

    The kind NAME is certain only inside a sentence; a capital letter at its
    start tells nothing. A line that ends, ends its sentence; ``LINE_END`` marks that.
    """
    value = word.strip(_EDGES)
    ends = word.rstrip("\"')]}*#&|”’»").endswith((".", "!", "?", ":", "…", LINE_END))
    if _NUMBER.fullmatch(value):
        return value, NUMBER, ends
    if value.lower() in UNITS:
        return value.lower(), UNIT, ends
    if value[:1].isupper() and not value[1:].isupper() and _NAME.fullmatch(value):
        return value.lower(), NAME, ends
    return value.lower(), LITERAL, ends


def _split(text: str | None) -> list[str]:
    text = (text or "").replace("\n", f"{LINE_END}\n")
    return (text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text)).split()


class Templates:
    """The words of a chunk of texts as templates, each distinct word looked at once."""

    def __init__(self, texts: list[str | None]):
        words = Numbering()
        numbers = [words.of(_split(t)) for t in texts]
        classes = [classify(w) for w in words]
        self.values = [v for v, _, _ in classes]
        encoded = [v.encode() for v in self.values]
        self.value_hashes = np.array([xxhash.xxh64_intdigest(v) for v in encoded], np.uint64)
        kinds = np.array([k for _, k, _ in classes], np.int8)
        ends = np.array([e for _, _, e in classes], bool)
        blank = np.array([not v for v in self.values], bool)
        # Words of nothing but punctuation are no part of a template.
        numbers = [n[~blank[n]] if len(n) else n for n in numbers]
        self.starts = np.cumsum([0, *map(len, numbers)])
        self.words = np.concatenate(numbers) if numbers else np.zeros(0, np.int32)
        self.text = np.repeat(np.arange(len(numbers)), np.diff(self.starts))
        kind = kinds[self.words]
        opens = np.ones(len(kind), bool)
        opens[1:] = ends[self.words[:-1]]
        opens[self.starts[:-1][self.starts[:-1] < len(kind)]] = True
        self.kinds = {PLAIN: np.where((kind == NAME) & opens, LITERAL, kind), NAMES_FIRST: kind, EXACT: np.full_like(kind, LITERAL)}
        self.opens = np.append(opens, True)
        self.value_bytes = np.array([len(v) for v in encoded], np.int64)

    def windows(self, reading: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of the window that begins at each word, and whether it lies in one text and has enough ordinary words."""
        kinds = self.kinds[reading]
        typed = np.where(kinds == LITERAL, self.value_hashes[self.words], _SLOT_HASHES[kinds])
        n = max(0, len(typed) - width + 1)
        hashes = np.zeros(n, np.uint64)
        literals = np.zeros(n, np.int16)
        for i in range(width):
            hashes = hashes * np.uint64(_FACTOR) + typed[i : i + n]
            literals += kinds[i : i + n] == LITERAL
        hashes ^= hashes >> np.uint64(29)
        return hashes, (self.text[:n] == self.text[width - 1 :][:n]) & (literals >= min(MIN_LITERALS, width))

    def whole_texts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of the window that begins at each word, and whether it is a whole text that can be looked up."""
        hashes = self.windows(EXACT, width)[0]
        at = np.arange(len(hashes))
        whole = (np.diff(self.starts) == width)[self.text[at]] & (self.starts[self.text[at]] == at)
        short = (np.bincount(self.text, self.value_bytes[self.words], len(self.starts) - 1) < SHORT_ITEM_BYTES)[self.text[at]]
        return np.where(short, hashes ^ _SENTENCE, hashes), whole & (~short | (width > 1))

    def sentences(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash that a short item has, for the window that begins at each word, and whether it is a sentence or line."""
        hashes, inside = self.windows(EXACT, width)
        return hashes ^ _SENTENCE, inside & self.opens[: len(hashes)] & self.opens[width:][: len(hashes)]

    def slots(self, reading: int, at: int, width: int) -> list[str]:
        """The values in the placeholders of a window, in order."""
        kinds = self.kinds[reading]
        return [self.values[self.words[i]] for i in range(at, at + width) if kinds[i] != LITERAL]


WINDOWS = "id long, reading int, words int, at long, hash long, slots array<string>"


def _table(found: Templates, ids: pa.Array, reading: int, width: int, hashes: np.ndarray, keep: np.ndarray) -> pa.RecordBatch:
    at = np.flatnonzero(keep)
    return pa.record_batch(
        {
            "id": ids.take(pa.array(found.text[at])),
            "reading": pa.array(np.full(len(at), reading, np.int32)),
            "words": pa.array(np.full(len(at), width, np.int32)),
            "at": pa.array(at - found.starts[found.text[at]], pa.int64()),
            "hash": hashes[at].view(np.int64),
            "slots": pa.array([found.slots(reading, i, width) for i in at], pa.list_(pa.string())),
        }
    )


def item_windows(items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """(id, reading, words, at, hash, slots) of the windows of each item in each reading.

    Windows with fewer than ``MIN_LITERALS`` ordinary words are left out. An
    item of fewer than ``width`` words is one exact window of its own length.
    """

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            found = Templates(chunk.column("text").to_pylist())
            for reading in READINGS:
                yield _table(found, chunk.column("id"), reading, width, *found.windows(reading, width))
            for short in range(1, width):
                yield _table(found, chunk.column("id"), EXACT, short, *found.whole_texts(short))

    return items.select(F.col("item_id").cast("long").alias("id"), "text").mapInArrow(windows, WINDOWS)


def document_windows(docs: DataFrame, wanted: np.ndarray, widths: list[int], width: int = WINDOW_WORDS) -> DataFrame:
    """The windows of documents, as :func:`item_windows` has them, that items may have too.

    ``wanted`` is a bit filter over the top bits of hashes. ``widths`` are the
    lengths of the items that are shorter than ``width``. A window that is
    the same in several readings is given once.
    """

    def is_wanted(hashes: np.ndarray) -> np.ndarray:
        top = hashes >> np.uint64(64 - FILTER_BITS)
        return (wanted[top >> np.uint64(3)] >> (top & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            found = Templates(chunk.column("text").to_pylist())
            earlier = []
            for reading in READINGS:
                hashes, keep = found.windows(reading, width)
                for other in earlier:
                    keep &= hashes != other
                earlier.append(hashes)
                yield _table(found, chunk.column("id"), reading, width, hashes, keep & is_wanted(hashes))
            for short in widths:
                for hashes, keep in (found.windows(EXACT, short), found.sentences(short)):
                    yield _table(found, chunk.column("id"), EXACT, short, hashes, keep & is_wanted(hashes))

    return docs.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(windows, WINDOWS)


def bit_filter(windows: DataFrame) -> np.ndarray:
    """A bit for each value of the top ``FILTER_BITS`` bits of a hash, set where a window has it.

    Its size does not depend on the number of windows.
    """
    top = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    words = windows.groupBy(F.shiftright(top, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(hash >>> 40 & 63 as int))")).alias("bits")
    )
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in words.toLocalIterator():
        bits[row["word"]] = row["bits"]
    return bits.view(np.uint8)


def contaminated_pairs(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5, width: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, item_id, windows, share, changed_slots): documents and the items they hold.

    ``share`` is the part of the item's windows that match with consistent
    slots in one place and one reading, ``min_share`` at least. ``changed_slots`` counts the item's values
    that the document replaces. Null texts and
    items of a single short word have no windows and match nothing. Documents without a doc_id are
    reported together under a null doc_id.
    """
    items = stage(item_windows(benchmark, width), "benchmark-windows")
    counts = items.groupBy(F.col("id").alias("item_id"), "reading").agg(
        F.count_distinct("at").alias("n"), F.expr("greatest(max(at + words) div 2, 1)").alias("half")
    )
    # A reading that leaves few windows usable must not decide on those alone.
    plain = counts.where(F.col("reading") == PLAIN).select("item_id", (F.col("n") / 2).alias("least"))
    sizes = counts.join(plain, "item_id", "left").select(
        "item_id", "reading", "half", F.greatest("n", F.coalesce("least", F.lit(0))).alias("item_windows")
    )
    widths = sorted(r["words"] for r in items.where(F.col("words") < width).select("words").distinct().collect())
    near = stage(document_windows(docs, bit_filter(items), widths, width), "candidate-windows")
    matches = near.select(F.col("id").alias("doc_id"), "at", "hash", "slots").join(
        items.select("hash", "reading", F.col("id").alias("item_id"), F.col("at").alias("item_at"), F.col("slots").alias("item_slots")), "hash"
    )
    # Copies of an item begin at least its length apart. Places overlap by half, so that a copy with up to half
    # as many words added lies in one. The null place is the whole document, for copies that are further torn apart.
    begins = F.floor((F.col("at") - F.col("item_at")) / F.col("half"))
    matches = matches.join(sizes, ["item_id", "reading"]).drop("item_windows").withColumn("place", F.explode(F.array(begins, begins - 1, F.lit(None))))
    # How often each pair of values meets in a slot; a value stands for the one it meets most.
    pair = ["doc_id", "item_id", "reading", "place"]
    met = F.explode_outer(F.arrays_zip(F.col("item_slots").alias("theirs"), F.col("slots").alias("ours")))
    slots = matches.select(*pair, "at", "item_at", met.alias("slot")).select(*pair, "at", "item_at", "slot.theirs", "slot.ours")
    counts = slots.where("theirs is not null").groupBy(*pair, "theirs", "ours").agg(F.count(F.lit(1)).alias("n"))
    best_ours = counts.groupBy(*pair, "theirs").agg(F.max(F.struct("n", "ours"))["ours"].alias("chosen_ours"))
    best_theirs = counts.groupBy(*pair, "ours").agg(F.max(F.struct("n", "theirs"))["theirs"].alias("chosen_theirs"))

    def same(other: DataFrame, *columns: str):
        named = other.select(*[F.col(c).alias(f"other_{c}") for c in columns], *[c for c in other.columns if c not in columns])
        test = F.lit(True)
        for c in columns:
            test = test & F.col(c).eqNullSafe(F.col(f"other_{c}"))
        return named, test

    ours, ours_test = same(best_ours, *pair, "theirs")
    checked = slots.join(ours, ours_test, "left").drop(*[f"other_{c}" for c in (*pair, "theirs")])
    theirs, theirs_test = same(best_theirs, *pair, "ours")
    checked = checked.join(theirs, theirs_test, "left")
    fits = F.col("theirs").isNull() | ((F.col("ours") == F.col("chosen_ours")) & (F.col("theirs") == F.col("chosen_theirs")))
    windows = checked.groupBy(*pair, "at", "item_at").agg(
        F.bool_and(fits).alias("consistent"), F.collect_set(F.when(F.col("theirs") != F.col("ours"), F.col("theirs"))).alias("changed")
    )
    return (
        windows.where("consistent")
        .groupBy(*pair)
        .agg(
            F.count_distinct("item_at").alias("windows"),
            F.size(F.array_distinct(F.flatten(F.collect_set("changed")))).alias("changed_slots"),
        )
        .join(sizes, ["item_id", "reading"])
        .withColumn("share", F.col("windows") / F.col("item_windows"))
        .where(F.col("share") >= min_share)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("share", "windows", (-F.col("changed_slots")).alias("unchanged"))).alias("best"))
        .select("doc_id", "item_id", "best.windows", "best.share", (-F.col("best.unchanged")).alias("changed_slots"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay.

    Each row is judged by its own text, also where doc_ids are null or repeated.
    """
    # A column of the input may have any name, so the key gets one that none has.
    key = max(["row", *docs.columns], key=len) + "_key"
    keyed = docs.select(row_key(docs).alias("doc_id"), "text")
    found = contaminated_pairs(keyed, benchmark, min_share).select(F.col("doc_id").alias(key)).distinct()
    return docs.withColumn(key, row_key(docs)).join(stage(found, "contaminated-documents"), key, "left_anti").drop(key)
