"""Folding newly arrived follow files into the stored mutual pairs.

Follow files land in a folder; Structured Streaming's file source takes each
file once and records it in its checkpoint, so a stopped job resumes without
losing or repeating a file. Each micro-batch turns its follows into two
flags of the canonical pair (a follows b, b follows a) and appends them to a
pair-flag log that reads OR together, so that a batch needs no shuffle. OR is idempotent and order-free, so files may arrive in
any order and batch sizes, a pair whose two follows come in different
files becomes mutual once both have arrived, and taking a file twice
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.sources.lines import REJECT_COLUMNS, classify_follow_lines
from amity.sources.tables import VersionedTable
from amity.streaming.keyed import DeltaLog
from amity.streaming.source import run

LINE_SCHEMA = "source_file string, line_no long, value string"
FLAG_SCHEMA = "src long, dst long, ab boolean, ba boolean"


def pair_flags(follows: DataFrame) -> DataFrame:
    """Each follow as its canonical pair (src <= dst): whether it shows src following dst, and the reverse."""
    return follows.select(
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
        (F.col("src") <= F.col("dst")).alias("ab"),
        (F.col("src") >= F.col("dst")).alias("ba"),
    )


def read_line_files(spark: SparkSession, path: str, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """Line files under ``path`` as a stream of (source_file, line_no, value).

    Parquet files carry their own columns; text files get the file name and
    no line numbers.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    if fmt == "text":
        return reader.text(path).select(
            F.col("_metadata.file_name").alias("source_file"), F.lit(None).cast("long").alias("line_no"), "value"
        )
    return reader.schema(LINE_SCHEMA).parquet(path).select("source_file", "line_no", "value")


def fold_follow_files(
    spark: SparkSession, path: str, work: str, fmt: str = "parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Take every follow file not yet taken and return the stored mutual pairs.

    Writes under ``work``: the pair-flag table, the quarantined lines and a
    table of the files each batch took.
    """
    flags = DeltaLog(spark, f"{work}/pairs", ["src", "dst"], FLAG_SCHEMA, combine=F.bool_or)
    quarantine = VersionedTable(spark, f"{work}/quarantine")
    taken = VersionedTable(spark, f"{work}/taken_files")
    lines = classify_follow_lines(read_line_files(spark, path, fmt, files_per_batch))
    # Of a valid line only the follow is used, so its text is not staged.
    rejected = F.col("reason").isNotNull()
    classified = lines.withColumns({c: F.when(rejected, F.col(c)) for c in ("line_no", "value")})

    def on_batch(batch: DataFrame, epoch: int) -> None:
        flags.write(pair_flags(batch.where(F.col("reason").isNull())), epoch)
        quarantine.commit(batch.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS), step=epoch)
        taken.commit(batch.select("source_file").distinct(), step=epoch)

    run(classified, f"{work}/checkpoint", on_batch, mode="append", stage=f"{work}/staged")
    return stored_mutual_pairs(flags)


def stored_mutual_pairs(flags: DeltaLog) -> DataFrame:
    return flags.current().where(F.col("ab") & F.col("ba")).select("src", "dst")
