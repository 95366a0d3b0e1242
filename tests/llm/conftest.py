"""Small document tables that the tests build."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

ODD_TEXTS = [None, "", " \t\r\n", "one", "two words", "é ü 漢字 🙂", "a\x0bb\x0cc\rd", "x" * 5000, "same " * 3000, "\n\n\n"]


@pytest.fixture
def prose():
    """Makes made-up prose of n words, the same for the same seed."""

    def make(n: int, seed: int) -> str:
        r = random.Random(seed)
        pieces = ["ra", "mo", "ti", "len", "dor", "sa", "vek", "u", "pir", "ost", "el", "na"]
        return " ".join("".join(r.choices(pieces, k=r.randint(1, 3))) for _ in range(n))

    return make


@pytest.fixture
def documents(spark):
    """A documents table from (doc_id, text) pairs, with columns whose names operators use themselves."""

    def make(rows, lang="en", source="a"):
        full = [(i, t, lang, source, len(t) if t is not None else None) for i, t in rows]
        df = spark.createDataFrame(full, DOCS)
        for clash in ("fingerprint", "runs", "row", "doc_key", "component_id", "hash", "kept"):
            df = df.selectExpr("*", f"'given' as {clash}")
        return df

    return make


@pytest.fixture
def odd_documents(documents):
    """Null, empty, blank and very long texts, repeated rows and missing ids."""
    rows = list(enumerate(ODD_TEXTS))
    return documents([*rows, rows[3], rows[7], (None, "no id here"), (None, None)])
