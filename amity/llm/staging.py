"""Intermediate results in the session's shared folder, and keys of documents.

An expensive result that is read more than once is written once and read
back. The files lie in ``spark.checkpoint.dir``, so a lost executor costs a
reread and not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.sources.tables import stored as stage

__all__ = ["row_key", "stage"]


def row_key(docs: DataFrame) -> Column:
    """A hash that names a document's row: of doc_id, text, lang and source, as far as present.

    Unlike the doc_id it is never null. Rows equal in all of these are one
    document given more than once and share their key.
    """
    given = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ("doc_id", "text", "lang", "source") if c in docs.columns]
    return F.xxhash64(*given)
