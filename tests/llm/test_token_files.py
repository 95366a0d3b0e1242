import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from amity.llm import token_files
from amity.llm.queries import tokenizer_file

TOKENIZER = "byte_bpe_50k.json"


@pytest.mark.parametrize("bits", [1, 3, 7, 8, 12, 15, 16, 17, 20, 31])
def test_packing_is_lossless_and_dense(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003).astype(np.uint32)
    payload = token_files.pack(ids, bits)
    assert len(payload) <= (1003 * bits + 7) // 8 + bits
    assert (token_files.unpack(payload, bits, 0, len(ids)) == ids).all()
    for start, stop in [(0, 1), (5, 5), (7, 20), (500, 1003)]:
        assert (token_files.unpack(payload, bits, start, stop) == ids[start:stop]).all()


def test_files_hold_every_document_in_order(spark, tmp_path, documents, odd_documents, prose):
    docs = odd_documents.unionByName(documents([(i, prose(i % 70, i)) for i in range(100, 300)]))
    folder = str(tmp_path / "ids")
    token_files.write_token_files(docs, folder, tokenizer_file(TOKENIZER), end_id=2, block_ids=500)
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0))
    ids = [np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2], "<u4") for r in rows]
    found = sorted(token_files.document_digests(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [r["doc_id"] for r in rows]
    assert [r["start"] for r in found] == [0, *np.cumsum([len(i) for i in ids])[:-1].tolist()]
    named = [(r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in found if r["doc_id"] is not None]
    assert named == [(r["doc_id"], len(i), zlib.crc32(i)) for r, i in zip(rows, ids) if r["doc_id"] is not None]
    whole = np.concatenate(ids[:-2])
    assert (token_files.read_ids(spark, folder, 900, 2400) == whole[900:2400]).all()


def test_an_empty_table_gives_empty_files(spark, tmp_path, odd_documents):
    folder = str(tmp_path / "none")
    token_files.write_token_files(odd_documents.limit(0), folder, tokenizer_file(TOKENIZER), end_id=2)
    assert token_files.document_digests(spark, folder).count() == 0
    assert len(token_files.read_ids(spark, folder, 0, 10)) == 0
