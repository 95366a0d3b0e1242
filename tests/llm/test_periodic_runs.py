import random

import numpy as np
from pyspark.sql import functions as F

from amity.llm import periodic_runs
from amity.llm.queries import run_digests


def runs_by_search(words, min_length=6, min_repeats=4):
    """Tries every period at every word."""
    found = []
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(min_length, min_repeats * q):
                stretch = words[i : i + length]
                if all(stretch[d:] != stretch[:-d] for d in range(1, q)):
                    found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_equals_a_search_of_all_periods():
    r = random.Random(3)
    for _ in range(500):
        texts = []
        for _ in range(r.randint(1, 4)):
            words = [r.randrange(r.randint(1, 3)) for _ in range(r.randint(0, 50))]
            if words and r.random() < 0.5:  # go on with the same few words
                a = r.randrange(len(words))
                p = r.randint(1, max(1, (len(words) - a) // 4))
                words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
            texts.append(words)
        least = r.choice([(6, 4), (2, 2), (5, 3)])
        found = periodic_runs.word_runs([np.array(t, np.int32) for t in texts], *least).tolist()
        assert found == [[i, *run] for i, t in enumerate(texts) for run in runs_by_search(t, *least)]


def test_runs_and_what_is_left(spark, documents, prose):
    text = f"{prose(20, 1)}\n{'we go on ' * 5}{prose(20, 2)}"
    docs = documents([(1, text), (2, prose(200, 3)), (3, None), (4, " \t\n"), (None, "no " * 9), (1, "a b c")])
    rows = sorted(periodic_runs.find_runs(docs).collect(), key=lambda r: r["n_words"])
    assert [(r["doc_id"], r["n_words"], len(r["runs"])) for r in rows] == [(3, 0, 0), (4, 0, 0), (1, 3, 0), (None, 9, 1), (1, 55, 1), (2, 200, 0)]
    assert rows[0]["collapsed"] == "" and rows[3]["collapsed"] == "no"
    assert tuple(rows[4]["runs"][0]) == (20, 15, 3)
    assert rows[4]["collapsed"] == f"{prose(20, 1)} we go on {prose(20, 2)}"


def test_summary_names_the_longest_run(spark, documents, odd_documents):
    row = run_digests(documents([(7, f"{'a b ' * 4} x {'c d ' * 4} e e e e e e"), (8, "a b")])).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (7, 3, 0, 8, 2, 4000)
    assert tuple(row[1])[:6] == (8, 0, None, None, None, None)
    assert run_digests(odd_documents).count() == odd_documents.count()
    assert run_digests(odd_documents.limit(0)).count() == 0
    assert run_digests(odd_documents).where(F.col("runs_sha256").isNull() | F.col("collapsed_sha256").isNull()).count() == 0
