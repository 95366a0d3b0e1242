from collections import Counter
from math import log10

import pytest

from amity.llm import language_model


class Automaton:
    """States, arcs and failure arcs held in plain dictionaries; None is the end token, also before a text."""

    def __init__(self, rows, priors):
        self.priors, self.counts = priors, Counter()
        for doc_id, text in rows:
            if not language_model.is_held_out(doc_id):
                tokens = [None, *language_model.ascii_lower_words(text), None]
                for i in range(1, len(tokens)):
                    self.counts.update(tuple(tokens[j : i + 1]) for j in range(max(0, i - len(priors)), i + 1))
        self.tokens = sum(n for g, n in self.counts.items() if len(g) == 1)
        self.types = sum(len(g) == 1 for g in self.counts)

    def arc(self, state, word):
        if not state:
            return (self.counts[(word,)] + 1) / (self.tokens + self.types + 1)
        prior = self.priors[len(state) - 1]
        return (self.counts[(*state, word)] + prior * self.arc(state[1:], word)) / (self.counts[state] + prior)

    def score(self, text):
        state, total = (None,), 0.0
        if state not in self.counts:
            state = ()
        for word in [*language_model.ascii_lower_words(text), None]:
            while state and (*state, word) not in self.counts:
                prior = self.priors[len(state) - 1]
                total += log10(prior / (self.counts[state] + prior))
                state = state[1:]
            total += log10(self.arc(state, word))
            state = (*state, word)[-len(self.priors) :]
            if state not in self.counts:
                state = ()
        return total


@pytest.mark.parametrize(("block_bytes", "range_tokens"), [(200, 700), (1 << 24, 1 << 20)])
def test_scores_equal_a_plain_automaton(monkeypatch, documents, odd_documents, prose, block_bytes, range_tokens):
    rows = [(i, f"{prose(i % 40, i)} {prose(9, i % 7)}") for i in range(100, 180)]
    docs = odd_documents.unionByName(documents([*rows, (None, "b a"), (None, "a b"), (None, "a b")]).repartition(7))
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    priors = (20.0, 4.0, 0.5)
    found = language_model.score_documents(docs, priors, range_tokens=range_tokens).collect()
    given = [(r["doc_id"], r["text"]) for r in docs.collect()]
    automaton = Automaton(given, priors)
    expected = []
    for doc_id, text in given:
        tokens = [*language_model.ascii_lower_words(text), None]
        known = sum(automaton.counts[(w,)] > 0 for w in tokens)
        base = sum(log10(automaton.arc((), w)) for w in tokens)
        expected.append((-1 if doc_id is None else doc_id, len(tokens), known, base, automaton.score(text)))
    rows = [(-1 if r["doc_id"] is None else r["doc_id"], r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in found]
    assert {r["train_tokens"] for r in found} == {automaton.tokens}
    assert all(r["held_out"] == language_model.is_held_out(r["doc_id"]) for r in found)
    for a, b in zip(sorted(rows), sorted(expected), strict=True):
        assert a[:3] == b[:3]
        assert a[3:] == pytest.approx(b[3:])


def test_longer_contexts_tell_more(documents, prose):
    """Phrases of four words that differ in their first word only by what follows."""
    texts = [(i, " ".join(f"{'ab'[(i + j) % 2]} then comes {'xy'[(i + j) % 2]}" for j in range(20))) for i in range(60)]
    short, long = (
        {r["doc_id"]: r["score"] for r in language_model.score_documents(documents(texts), priors).where("held_out").collect()}
        for priors in ((30.0,), (30.0, 5.0, 5.0))
    )
    assert short and all(long[i] > short[i] for i in short)


def test_an_empty_table(odd_documents):
    assert language_model.score_documents(odd_documents.limit(0)).count() == 0
