import hashlib
import random

import numpy as np
import pytest
import regex
import tiktoken

from amity.llm import byte_bpe
from amity.llm.queries import tokenizer_file
from amity.llm.words import encode_texts

RANKS = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def tokens():
    with open(tokenizer_file(RANKS), "rb") as f:
        return byte_bpe.parse_ranks(f.read())


@pytest.fixture(scope="module")
def reference(tokens):
    ranks = {t: i for i, t in enumerate(tokens)}
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_of_random_texts(tokens, reference):
    r = random.Random(3)
    odd = [chr(c) for c in [*range(0x250), 0x2028, 0x3000, 0x4E00, 0x1F600, 0x660, 0x300]]
    texts = ["".join(r.choices(odd, k=r.randint(0, 60))) for _ in range(500)]
    texts += ["".join(r.choices("ab cde\n\t'st", k=60)) for _ in range(500)]
    texts += ["a" * n for n in range(40)]
    texts += [b"".join(r.choices(tokens, k=8)).decode("utf-8", "ignore") for _ in range(1000)]
    encoder = byte_bpe.MergeReplay(tokens)
    found = encode_texts(texts, encoder.encode, regex.compile(byte_bpe.SPLIT_PATTERN))
    for text, ids in zip(texts, found):
        assert ids.tolist() == reference.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_merges_that_open_an_earlier_merge():
    # "ab" is joined after "abc" had its turn, as "c" only exists once "ab" is looked at in rank order.
    tokens = [bytes([b]) for b in range(256)] + [b"xabc", b"bc", b"xa", b"aa", b"aaa"]
    ranks = {t: i for i, t in enumerate(tokens)}
    own = tiktoken.Encoding("small", pat_str=r"\S+|\s+", mergeable_ranks=ranks, special_tokens={})
    r = random.Random(1)
    words = ["".join(r.choices("xabc", k=r.randint(1, 9))) for _ in range(400)]
    found = byte_bpe.MergeReplay(tokens).encode(words)
    assert [x.tolist() for x in found] == [own.encode_ordinary(w) for w in words]


def test_round_trip_digests(odd_documents, reference):
    found = byte_bpe.round_trip_digests(odd_documents, tokenizer_file(RANKS), chunk_bytes=2000).collect()
    texts = [r["text"] or "" for r in odd_documents.collect()]
    ids = [np.array(reference.encode_ordinary(t), "<u4") for t in texts]
    expected = [(len(i), hashlib.sha256(i.tobytes()).hexdigest(), hashlib.sha256(t.encode()).hexdigest()) for i, t in zip(ids, texts)]
    assert sorted(r[1:] for r in map(tuple, found)) == sorted(expected)


def test_documents_survive_encoding_and_decoding(odd_documents):
    encoded = byte_bpe.encode_documents(odd_documents, tokenizer_file(RANKS))
    decoded = byte_bpe.decode_documents(encoded, tokenizer_file(RANKS))
    given = [(r["doc_id"] or -1, r["text"] or "") for r in odd_documents.collect()]
    assert sorted((r["doc_id"] or -1, r["text"]) for r in decoded.collect()) == sorted(given)
    assert byte_bpe.encode_documents(odd_documents.limit(0), tokenizer_file(RANKS)).count() == 0
