"""Removal of passages that repeat across or within documents, line by line.

A run of lines with ``min_words`` words or more is deleted wherever it repeats
an earlier one. Documents are ordered by doc_id, those without one last.

Runs are found by winnowing. A window is the shortest stretch of lines from
some line on that holds ``min_words`` words. The smallest line hash in each
window is its fingerprint, so two equal runs of that length always share one.
Fingerprints are joined by value; windows whose fingerprint stands in only
one place are done with. From the others the matches grow both ways: a line
joins as long as the window that it starts or ends also stands earlier.

Only equal windows' first places are compared, never pairs of places, so a
line that is in every document costs one row per document. The first place
of a line is never deleted, so no text is lost from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.llm.staging import row_key, stage

LAST = (1 << 63) - 1


def _place(line: str) -> Column:
    return F.struct(F.coalesce("doc_id", F.lit(LAST)).alias("doc_id"), "doc_key", F.col(line).alias("line"))


def line_windows(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The windows of all documents: (doc_id, doc_key, first_line, last_line, fingerprint, content).

    Lines count from 0. Lines without a word are skipped. ``content`` is a
    hash of the window's line hashes in order. Each line has the window that
    it starts and the one that it ends, where the document has the words.
    """
    value = F.trim(F.translate("value", "\t\x0b\f\r", "    "))
    lines = (
        docs.select("doc_id", row_key(docs).alias("doc_key"), F.posexplode(F.split("text", "\n")).alias("line", "value"))
        .select("doc_id", "doc_key", "line", value.alias("value"))
        .where(F.col("value") != "")
        .select("doc_id", "doc_key", "line", F.xxhash64("value").alias("hash"), F.regexp_count("value", F.lit("[^ ]+")).alias("words"))
        .repartition("doc_key")
        .distinct()
    )
    own = Window.partitionBy("doc_key")
    so_far = F.sum("words").over(own.orderBy("line"))
    placed = lines.withColumn("end", so_far).withColumn("start", F.col("end") - F.col("words"))
    onward = own.orderBy("start").rangeBetween(0, min_words - 1)
    backward = own.orderBy("end").rangeBetween(1 - min_words, 0)

    def window(frame) -> Column:
        return F.struct(
            F.min("line").over(frame).alias("first_line"),
            F.max("line").over(frame).alias("last_line"),
            F.sum("words").over(frame).alias("words"),
            F.min("hash").over(frame).alias("fingerprint"),
            F.xxhash64(F.collect_list("hash").over(frame)).alias("content"),
        )

    return (
        placed.select("doc_id", "doc_key", window(onward).alias("onward"), window(backward).alias("backward"))
        .select("doc_id", "doc_key", F.inline(F.array("onward", "backward")))
        .where(F.col("words") >= min_words)
        .drop("words")
    )


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, doc_key, runs): the runs of lines to delete from each document that has any.

    ``runs`` is an ordered array of (first_line, last_line) without overlaps.
    """
    windows = stage(line_windows(docs, min_words), "line-windows")
    places = windows.groupBy("fingerprint").agg(
        F.min(_place("first_line")).alias("first"), F.max(_place("first_line")).alias("last")
    )
    shared = stage(places.where("first != last").select("fingerprint"), "shared-fingerprints")
    matched = stage(windows.join(shared, "fingerprint", "left_semi"), "matched-windows")
    first_places = stage(
        matched.groupBy("content")
        .agg(F.min(_place("first_line")).alias("first"), F.max(_place("first_line")).alias("last"))
        .where("first != last")
        .select("content", "first"),
        "first-places",
    )
    later = (
        matched.join(first_places, "content")
        .where(_place("first_line") > F.col("first"))
        .select("doc_id", "doc_key", "first_line", "last_line")
    )
    own = Window.partitionBy("doc_key").orderBy("first_line", "last_line")
    reached = F.max("last_line").over(own.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_line") > reached + 1, F.lit(True)).cast("int")
    return (
        later.repartition("doc_key")
        .withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(own.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_key", "run")
        .agg(F.first("doc_id").alias("doc_id"), F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"))
        .groupBy("doc_key")
        .agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias("runs"))
    )


def _without_runs(text: Column, runs: Column) -> Column:
    """The lines before, between and after the runs."""
    lines = F.split(text, "\n")

    def part(i: Column) -> Column:
        start = F.coalesce(F.get(runs, i - 1)["last_line"] + 1, F.lit(0))
        end = F.coalesce(F.get(runs, i)["first_line"], F.size(lines))
        return F.struct(start.alias("start"), (end - start).alias("n"))

    parts = F.transform(F.sequence(F.lit(0), F.size(runs)), part)
    return F.array_join(F.flatten(F.transform(parts, lambda p: F.slice(lines, p["start"] + 1, p["n"]))), "\n")


def remove_repeated_runs(docs: DataFrame, min_words: int = 50, count_column: str | None = None) -> DataFrame:
    """``docs`` with repeated runs of ``min_words`` words or more cut from ``text``.

    All rows and columns stay; a text that only repeats others becomes empty
    and a null text stays null. A column ``n_chars`` is brought up to date.
    Rows that are equal in doc_id, text, lang and source are one document
    given twice, and both get its result. ``count_column`` names a column for
    the number of lines deleted.
    """
    runs = stage(repeated_runs(docs, min_words).select("doc_key", "runs"), "repeated-runs")
    # The runs grow with the corpus, so the texts are joined in one way at every size.
    keyed = docs.select(F.struct(*docs.columns).alias("row"), row_key(docs).alias("doc_key"))
    found = keyed.join(runs.hint("merge"), "doc_key", "left")
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(_without_runs(F.col("row.text"), F.col("runs")))
    cleaned = found.select("row", "runs", text.alias("cleaned"))
    replaced = {"text": F.col("cleaned"), "n_chars": F.coalesce(F.char_length("cleaned").cast("long"), F.col("row.n_chars"))} if "n_chars" in docs.columns else {"text": F.col("cleaned")}
    columns = [replaced.get(c, F.col("row")[c]).alias(c) for c in docs.columns]
    if count_column:
        lines = F.aggregate("runs", F.lit(0), lambda n, r: n + r["last_line"] - r["first_line"] + 1)
        columns.append(F.coalesce(lines, F.lit(0)).alias(count_column))
    return cleaned.select(columns)
