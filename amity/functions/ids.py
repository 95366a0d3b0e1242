"""Column expressions for user ids as they appear in text.

User ids travel through files as text: zero-padded to eight characters in
stored keys, plain in follow files, sometimes with white space or a sign.
Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and needs no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id is an optional sign and ASCII digits, with ASCII white space
# (space, tab, CR, LF) allowed around it. Other digit scripts, decimals and
# hex do not match.
ID_TEXT = r"^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$"

# Width of a padded id in stored keys. Longer ids are never truncated.
PAD_WIDTH = 8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Same, without anchors, for building patterns of whole lines.
ID_FIELD = r"[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*"


def parse_id(c: Column | str) -> Column:
    """Parse id text to a long, or null when it is not a valid id.

    Valid: optional '+' or '-', then ASCII digits, inside the signed 64-bit
    range, leading zeros allowed, surrounded by optional ASCII white space.
    One anchored match checks the shape; Spark's own cast then reads the
    number and gives null outside the 64-bit range.
    """
    col = _col(c)
    return F.when(col.rlike(ID_TEXT), col.try_cast("bigint"))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or only white space."""
    return F.regexp_replace(_col(c), r"\s", "") == F.lit("")


def pad_id(c: Column | str, width: int = PAD_WIDTH) -> Column:
    """Zero-pad a long id to `width` characters without ever truncating it."""
    return F.format_string(f"%0{width}d", _col(c))


def parse_id_list(c: Column | str, sep: str = ",") -> Column:
    """Split a list of ids and parse every item; empty or bad items are dropped.

    A null list gives an empty array.
    """
    items = F.split(F.coalesce(_col(c), F.lit("")), sep)
    parsed = F.transform(items, lambda x: F.when(x.rlike(ID_TEXT), x.try_cast("bigint")))
    return F.filter(parsed, lambda x: x.isNotNull())


def pad_id_list(c: Column | str, width: int = PAD_WIDTH, sep: str = ",") -> Column:
    """Join an array of ids as padded text, in ascending numeric order."""
    return F.array_join(F.transform(F.sort_array(_col(c)), lambda x: F.format_string(f"%0{width}d", x)), sep)


def md5_draw(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts joined by ':'."""
    return F.md5(F.concat_ws(":", *[_col(p).cast("string") for p in parts]))


def md5_prefix_value(h: Column | str) -> Column:
    """The integer value of the first 8 hex digits of a digest, in [0, 2^32)."""
    return F.conv(F.substring(_col(h), 1, 8), 16, 10).cast("bigint")
