import zlib
from collections import Counter

from amity.llm import sharding


def test_shards_are_even_and_numbered_without_gaps(documents, prose):
    rows = [(i, prose(20 + i % 50, i)) for i in range(3000)]
    rows += [(10_000 + i, "the same text in a third of all rows") for i in range(1500)]
    found = sharding.assign_shards(documents(rows)).collect()
    texts = dict(rows)
    assert len(found) == len(rows)
    assert all(r["size"] == len(texts[r["doc_id"]].encode()) + 1 for r in found)
    assert all(r["text_crc32"] == zlib.crc32(texts[r["doc_id"]].encode()) for r in found)
    size = Counter()
    for r in found:
        size[r["shard"]] += r["size"]
    mean = sum(size.values()) / 16
    assert sorted(size) == list(range(16))
    assert all(abs(s - mean) < 0.05 * mean for s in size.values())
    for shard in size:
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_odd_rows_and_empty_tables(odd_documents):
    found = sharding.assign_shards(odd_documents, shards=3)
    assert found.count() == odd_documents.count()
    assert found.select("shard", "slot").distinct().count() == odd_documents.count()
    assert sharding.assign_shards(odd_documents.limit(0)).count() == 0
