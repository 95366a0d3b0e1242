import random

import numpy as np
import pytest
import xxhash

from pyspark.sql import functions as F

from amity.llm import simhash


def slow_fingerprint(text):
    words = [w for w in (text or "").encode().lower().replace(b"\x0b", b" ").replace(b"\x0c", b" ").split()]
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(values, max_bits):
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= max_bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_fingerprint_counts_bits_of_all_shingles(prose):
    for text in [None, "", "One", "one TWO", "a b c d", "Été  à\tla\x0bplage", prose(300, 1)]:
        assert simhash.text_fingerprint(text) == slow_fingerprint(text)


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_are_those_of_all_pairs(spark, max_bits):
    r = random.Random(max_bits)
    centres = [r.getrandbits(64) for _ in range(4)] + [0, (1 << 64) - 1]
    # One dense cluster fills its index nodes far beyond a single run.
    near = [centres[0] ^ sum(1 << b for b in r.sample(range(12), r.randint(0, 6))) for _ in range(600)]
    far = [r.choice(centres) ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 5))) for _ in range(300)]
    values = np.array(sorted({*near, *far, *centres}), np.uint64)
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    found = simhash.linked_fingerprints(df, max_bits).collect()
    pairs = {tuple(sorted((r["src"] % 2**64, r["dst"] % 2**64))) for r in found}
    i, j = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits, 1))
    assert pairs == {(int(values[a]), int(values[b])) for a, b in zip(i, j)}
    assert len(found) == len(pairs)


def test_groups_equal_brute_force(documents, prose):
    texts = []
    for seed in range(12):
        words = prose(400, seed).split()
        for copy in range(3):
            changed = list(words)
            changed[100 + copy] = f"other{copy}"
            texts.append(" ".join(changed))
    texts += ["", None, "short text", "short text"]
    rows = list(enumerate(texts))
    found = {r["doc_id"]: r for r in simhash.simhash_groups(documents(rows)).collect()}
    values = [slow_fingerprint(t) for t in texts]
    assert {i: found[i]["component_id"] for i in found} == dict(enumerate(slow_groups(values, 2)))
    assert {i: int(found[i]["fingerprint"], 16) for i in found} == dict(enumerate(values))


def test_one_document_of_each_group_stays(documents, prose):
    text = prose(200, 1)
    other = prose(200, 2)
    docs = documents([(5, text), (3, text), (4, other), (3, text), (None, text), (None, prose(200, 3)), (None, prose(200, 3)), (4, prose(200, 4))])
    docs = docs.withColumn("row_key", F.lit("given"))
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    found = {(r["doc_id"], r["text"]) for r in kept.collect()}
    assert found == {(3, text), (4, other), (4, prose(200, 4)), (None, prose(200, 3))} and kept.count() == 4


def test_odd_rows_and_empty_tables(odd_documents):
    assert simhash.simhash_groups(odd_documents).count() == odd_documents.count()
    assert simhash.simhash_groups(odd_documents.limit(0)).count() == 0
    assert simhash.keep_one_per_group(odd_documents.limit(0)).count() == 0
