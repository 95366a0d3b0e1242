"""Parsers for the raw text inputs of the follow graph.

Every parser takes a DataFrame of raw rows (``source_file``, ``line_no``,
``value`` for line files) and returns a :class:`Parsed`: the typed rows and
the rejected rows with a reason. Both come from one projection, so Spark
classifies each row once per scan; nothing leaves the JVM.

Strict mode raises on the first malformed row that a task meets, through
``raise_error``, so the job fails the way a strict batch loader should.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.ids import ID_FIELD, is_blank, parse_id, parse_id_list

REJECT_COLUMNS = ["source_file", "line_no", "value", "reason"]

# A follow line: two ids, then optionally more fields of anything.
FOLLOW_SHAPE = rf"(?s)^{ID_FIELD},{ID_FIELD}(,.*)?$"

# A pair line: two ids separated by a tab. Fields never hold a tab, so the
# white space around an id is space, CR or LF. Trailing empty fields are
# allowed; 'fail' mode also allows further fields of anything.
_PAIR_ID = r"[ \r\n]*[+-]?[0-9]+[ \r\n]*"
# \z, as $ would also match before a final line break.
PAIR_SHAPE_DROP = rf"^{_PAIR_ID}\t{_PAIR_ID}\t*\z"
PAIR_SHAPE_FAIL = rf"(?s)^{_PAIR_ID}\t{_PAIR_ID}(\t.*)?$"


@dataclass(frozen=True)
class Parsed:
    """Typed rows and the rejected rows (file, line, value, reason)."""

    rows: DataFrame
    rejects: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as raw line rows (source_file, line_no, value).

    Spark's text reader splits large files across tasks and does not number
    lines, so ``line_no`` is null here; tables exported with line numbers
    keep theirs.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value"),
    )


def _fail_on(reason: Column, what: str) -> Column:
    """A predicate that is true for good rows and raises for the first bad one."""
    message = F.concat(
        F.lit(f"malformed {what} at "),
        F.coalesce(F.col("source_file"), F.lit("?")),
        F.lit(":"),
        F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
        F.lit(": "),
        reason,
    )
    return F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(message))


def _split(classified: DataFrame, keep: list[str], strict: bool, what: str) -> Parsed:
    if strict:
        rows = classified.where(_fail_on(F.col("reason"), what))
    else:
        rows = classified.where(F.col("reason").isNull())
    rejects = classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return Parsed(rows.select(*keep), rejects)


def classify_follow_lines(lines: DataFrame) -> DataFrame:
    """Add src, dst and reason (null when valid) to raw follow lines.

    A line is ``src,dst``: at least two comma-separated fields, the first two
    each a valid id (see :func:`amity.functions.ids.parse_id`); later fields
    are ignored whatever they hold. A valid line costs one anchored match
    and two casts; the reason of a bad line is worked out only for it.
    """
    v = F.col("value")
    shape = v.rlike(FOLLOW_SHAPE)
    first = F.substring_index(v, ",", 1)
    second = F.substring_index(F.substring_index(v, ",", 2), ",", -1)
    src = F.when(shape, first.try_cast("bigint"))
    dst = F.when(shape, second.try_cast("bigint"))
    has_sep = F.instr(v, ",") > 0
    reason = (
        F.when(src.isNotNull() & dst.isNotNull(), F.lit(None).cast("string"))
        .when(v.isNull() | is_blank(v), F.lit("blank"))
        .when(~has_sep, F.lit("one field"))
        .when(parse_id(first).isNull(), F.lit("bad first id"))
        .otherwise(F.lit("bad second id"))
    )
    return lines.select("source_file", "line_no", "value", src.alias("src"), dst.alias("dst"), reason.alias("reason"))


def parse_follow_lines(lines: DataFrame, strict: bool = False) -> Parsed:
    """Typed follows (source_file, line_no, src, dst), one per valid line."""
    return _split(classify_follow_lines(lines), ["source_file", "line_no", "src", "dst"], strict, "follow line")


def classify_pair_lines(lines: DataFrame, mode: str = "drop") -> DataFrame:
    """Add src, dst and reason to raw tab-separated pair lines.

    Empty fields at the end are removed first. In ``'drop'`` mode a line must
    then hold exactly two fields; in ``'fail'`` mode at least two, and later
    ones are ignored. A valid line costs one anchored match and two casts;
    the reason of a bad line is worked out only for it.
    """
    if mode not in ("drop", "fail"):
        raise ValueError(f"mode must be 'drop' or 'fail', not {mode!r}")
    v = F.col("value")
    shape = v.rlike(PAIR_SHAPE_DROP if mode == "drop" else PAIR_SHAPE_FAIL)
    src = F.when(shape, F.substring_index(v, "\t", 1).try_cast("bigint"))
    dst = F.when(shape, F.substring_index(F.substring_index(v, "\t", 2), "\t", -1).try_cast("bigint"))
    stripped = F.regexp_replace(v, r"\t+\z", "")
    tabs = F.length(stripped) - F.length(F.replace(stripped, F.lit("\t"), F.lit("")))
    reason = (
        F.when(src.isNotNull() & dst.isNotNull(), F.lit(None).cast("string"))
        .when(v.isNull() | is_blank(v), F.lit("blank"))
        .when(tabs < 1, F.lit("one field"))
    )
    if mode == "drop":
        reason = reason.when(tabs > 1, F.lit("extra fields"))
    reason = reason.when(parse_id(F.substring_index(stripped, "\t", 1)).isNull(), F.lit("bad first id")).otherwise(
        F.lit("bad second id")
    )
    return lines.select("source_file", "line_no", "value", src.alias("src"), dst.alias("dst"), reason.alias("reason"))


def parse_pair_lines(lines: DataFrame, mode: str = "drop", strict: bool = False) -> Parsed:
    """Typed pairs (source_file, line_no, src, dst), one per valid line.

    In ``'drop'`` mode bad lines are simply left out; ``rejects`` still lists
    them for callers that want to report. ``strict`` raises on the first bad
    line.
    """
    return _split(classify_pair_lines(lines, mode), ["source_file", "line_no", "src", "dst"], strict, "pair line")


def parse_start_lines(lines: DataFrame) -> Parsed:
    """Start-user rows (source_file, line_no, id), one per valid line.

    Blank lines are skipped silently; other bad lines go to ``rejects``.
    Rows are not deduplicated: see :func:`start_ids`.
    """
    v = F.col("value")
    uid = parse_id(v)
    blank = v.isNull() | is_blank(v)
    classified = lines.select(
        "source_file",
        "line_no",
        "value",
        uid.alias("id"),
        F.when(blank, F.lit("blank")).when(uid.isNull(), F.lit("bad id")).alias("reason"),
    )
    rows = classified.where(F.col("reason").isNull()).select("source_file", "line_no", "id")
    rejects = classified.where(F.col("reason") == "bad id").select(*REJECT_COLUMNS)
    return Parsed(rows, rejects)


def start_ids(lines: DataFrame) -> DataFrame:
    """The set of start users (id) in start-user files."""
    return parse_start_lines(lines).rows.select("id").distinct()


def normalize_seen_keys(seen_keys: DataFrame) -> DataFrame:
    """One row per visited user: (id, marked_at, forms).

    Padded and plain keys of one user merge; ``marked_at`` is the earliest
    store time and ``forms`` the number of keys that name the user. Keys that
    are not ids are dropped.
    """
    return (
        seen_keys.select(parse_id("row_key").alias("id"), F.col("cell_ts"))
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("cell_ts").alias("marked_at"), F.count(F.lit(1)).cast("int").alias("forms"))
    )


def seen_ids(seen_keys: DataFrame) -> DataFrame:
    """The visited set (id) of a visited-store export."""
    return seen_keys.select(parse_id("row_key").alias("id")).where(F.col("id").isNotNull()).distinct()


def decode_friend_lists(friend_lists: DataFrame) -> DataFrame:
    """Stored text friend lists as typed adjacency (id, friends array<long>).

    Keys and entries are parsed as ids; bad keys drop the row, bad or empty
    entries are skipped, a null list is empty. Rows whose keys name the same
    user (``00012345`` and ``12345``) merge. Entries keep duplicates and are
    sorted ascending. Each list is parsed in place with higher-order
    functions; only the merge of keys shuffles.
    """
    typed = friend_lists.select(parse_id("row_key").alias("id"), parse_id_list("friends").alias("friends")).where(
        F.col("id").isNotNull()
    )
    return typed.groupBy("id").agg(F.sort_array(F.flatten(F.collect_list("friends"))).alias("friends"))


def parse_reach_requests(requests: DataFrame) -> Parsed:
    """Valid reach requests (request_id, source, hops, method, requested_at).

    The source is parsed as an id, hops must be a non-negative integer and the
    method, trimmed and lower-cased, must be ``lookup`` or ``closure``.
    """
    method = F.lower(F.regexp_replace(F.col("method"), r"^\s+|\s+$", ""))
    source = parse_id("source_key")
    reason = (
        F.when(source.isNull(), F.lit("bad source"))
        .when(F.col("hops").isNull() | (F.col("hops") < 0), F.lit("bad hops"))
        .when(method.isNull() | ~method.isin("lookup", "closure"), F.lit("bad method"))
    )
    classified = requests.select(
        "request_id",
        source.alias("source"),
        F.col("hops").cast("int").alias("hops"),
        method.alias("method"),
        "requested_at",
        F.col("source_key"),
        F.col("method").alias("given_method"),
        reason.alias("reason"),
    )
    rows = classified.where(F.col("reason").isNull()).select("request_id", "source", "hops", "method", "requested_at")
    rejects = classified.where(F.col("reason").isNotNull()).select(
        "request_id", "source_key", "hops", F.col("given_method").alias("method"), "requested_at", "reason"
    )
    return Parsed(rows, rejects)
