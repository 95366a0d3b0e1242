"""The corpus operators over a folder of Parquet tables, with production parameters.

Each query takes (spark, folder) and reads whole tables of that folder.
Vocabulary files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm import (
    byte_bpe,
    decontamination,
    language_model,
    license_scan,
    line_dedup,
    periodic_runs,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    token_files,
    vector_codes,
    web_archives,
)
from amity.sources.tables import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word shingles, 2 bits at most."""
    return simhash.simhash_groups(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document after encoding and after decoding again."""
    return byte_bpe.round_trip_digests(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that stand earlier, and the lines cut from it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_runs(docs, min_words=50, count_column="removed_lines")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Shape statistics of every document and whether it is kept."""
    judged = quality_rules.judge_documents(_table(spark, folder, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "distance")


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in newly written token files, and a checksum of what was read back."""
    files = new_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), files, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.document_digests(spark, files)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.contaminated_pairs(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the fold that is held out for tests."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_classifier.score_quality(_table(spark, folder, "documents"), labels)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted", "passages", "worst_passage"
    )


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model of six sevenths of them."""
    return language_model.score_documents(_table(spark, folder, "documents"), folds=7, held_out_fold=2)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document's notices name."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"), license_scan.notice_templates(spark))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """What newly written web archives hold for every page: its payload's size and digest, or the page it repeats."""
    archive = new_folder(spark, "web-archives")
    pages = _table(spark, folder, "pages").select("page_id", "url", F.col("html").alias("payload"))
    web_archives.write_page_archives(pages, archive)
    web_archives.normalise_archives(spark, f"{archive}/streams", archive)
    records = web_archives.read_archives(spark.read.parquet(f"{archive}/index"))
    digest = F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1))
    page = {c: F.expr(f"try_cast(substring_index({c}, ':', -1) as bigint)") for c in ("record_id", "refers_to")}
    return records.select(
        page["record_id"].alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", page["refers_to"].alias("refers_to")
    )


def vector_codes_report(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code for every vector, how far it is off, and a digest of the codebooks."""
    coded, books = vector_codes.encode_vectors(_table(spark, folder, "embeddings"), parts=16, entries=64, rounds=2)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return vector_codes.with_group_errors(coded).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs of repeated words in every document, its longest one, and digests of all of them and of what is left."""
    found = periodic_runs.find_runs(docs, min_length=6, min_repeats=4)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
