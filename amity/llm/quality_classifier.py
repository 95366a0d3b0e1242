"""Document quality from attention over passages.

A document is a bag of passages, and only the whole document has a label. An
encoder turns each passage into a small vector; gated attention gives each
vector a weight, learned from the document labels alone; and the weighted sum
of the vectors is scored. So a document can be marked down for one bad
passage, and the weights tell which one.

The model is learned on the driver from a bounded sample of labelled
documents and has a fixed size. All documents are then scored in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.words import Numbering, text_chunks

PASSAGE_WORDS = 200
MAX_TRAINING_DOCS = 8_000
CHUNK_BYTES = 4 << 20
N_FEATURES = 256 + 4

_PARAMETERS = {"encode": (N_FEATURES, 24), "encode_bias": (24,), "tanh": (24, 12), "gate": (24, 12), "attend": (12,), "score": (24,), "score_bias": (1,)}


def passage_features(texts: list[str | None], passage_words: int = PASSAGE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Features of the passages of each text, and where each text's passages begin.

    A passage is a stretch of ``passage_words`` words. Its features are the
    shares of all byte values, the mean word length, the share of distinct
    words, the share of words that repeat the one before, and the share that
    ends a three-word phrase seen earlier in the text. A text without words
    is one passage of zeros.
    """
    vocabulary = Numbering()
    split = [(t or "").encode().split() for t in texts]
    counts = np.array([len(w) for w in split], np.int64)
    n_passages = np.maximum(1, -(-counts // passage_words))
    starts = np.append(0, np.cumsum(n_passages))
    features = np.zeros((starts[-1], N_FEATURES), np.float32)
    if not counts.sum():
        return features, starts[:-1]
    ids = np.concatenate([vocabulary.of(w) for w in split]).astype(np.uint64)
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(ids)) - np.repeat(np.cumsum(counts) - counts, counts)
    passage = starts[text] + place // passage_words
    words = np.bincount(passage, minlength=len(features)).clip(1)

    lengths = np.array([len(w) for w in vocabulary], np.int64)[ids.astype(np.int64)]
    letters = np.frombuffer(b"".join([b"".join(w) for w in split]), np.uint8)
    shares = np.bincount(np.repeat(passage, lengths) * 256 + letters, minlength=256 * len(features)).reshape(-1, 256)
    features[:, :256] = np.sqrt(shares / shares.sum(axis=1, keepdims=True).clip(1))

    def share(marked: np.ndarray) -> np.ndarray:
        return np.bincount(passage[marked], minlength=len(features)) / words

    def is_first(keys: np.ndarray) -> np.ndarray:
        first = np.zeros(len(keys), bool)
        first[np.unique(keys, return_index=True)[1]] = True
        return first

    features[:, 256] = np.log(shares.sum(axis=1).clip(1) / words)
    features[:, 257] = share(is_first(passage.astype(np.uint64) << np.uint64(32) | ids))
    again = np.zeros(len(ids), bool)
    again[1:] = (ids[1:] == ids[:-1]) & (place[1:] > 0)
    features[:, 258] = share(again)
    phrase = ids.copy()
    for i in (1, 2):
        phrase[i:] += ids[:-i] * np.uint64((0, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)[i])
    phrase = (phrase ^ (phrase >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25) + text.astype(np.uint64)
    features[:, 259] = share(~is_first(phrase) & (place >= 2))
    return features, starts[:-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Gated attention over passages; see Ilse, Tomczak and Welling, 2018."""

    mean: np.ndarray
    spread: np.ndarray
    parameters: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        p = self.parameters
        x = (features - self.mean) / self.spread
        encoded = np.tanh(x @ p["encode"] + p["encode_bias"])
        tanh, gate = np.tanh(encoded @ p["tanh"]), _sigmoid(encoded @ p["gate"])
        logits = (tanh * gate) @ p["attend"]
        counts = np.diff(np.append(starts, len(features)))
        raised = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), counts))
        weights = raised / np.repeat(np.add.reduceat(raised, starts), counts)
        pooled = np.add.reduceat(weights[:, None] * encoded, starts)
        scores = _sigmoid(pooled @ p["score"] + p["score_bias"])
        return {"x": x, "encoded": encoded, "tanh": tanh, "gate": gate, "weights": weights, "pooled": pooled, "scores": scores, "counts": counts}

    def gradients(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy of the documents."""
        p, f = self.parameters, self.forward(features, starts)
        error = (f["scores"] - labels) / len(labels)
        of_pooled = np.repeat(error[:, None] * p["score"], f["counts"], axis=0)
        of_weight = (of_pooled * f["encoded"]).sum(axis=1)
        mean_weight = np.repeat(np.add.reduceat(f["weights"] * of_weight, starts), f["counts"])
        of_logit = f["weights"] * (of_weight - mean_weight)
        of_tanh = of_logit[:, None] * p["attend"] * f["gate"] * (1 - f["tanh"] ** 2)
        of_gate = of_logit[:, None] * p["attend"] * f["tanh"] * f["gate"] * (1 - f["gate"])
        of_encoded = f["weights"][:, None] * of_pooled + of_tanh @ p["tanh"].T + of_gate @ p["gate"].T
        of_input = of_encoded * (1 - f["encoded"] ** 2)
        return {
            "encode": f["x"].T @ of_input,
            "encode_bias": of_input.sum(axis=0),
            "tanh": f["encoded"].T @ of_tanh,
            "gate": f["encoded"].T @ of_gate,
            "attend": (f["tanh"] * f["gate"]).T @ of_logit,
            "score": f["pooled"].T @ error,
            "score_bias": error.sum(keepdims=True),
        }


def train(
    features: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 1500, batch: int = 128, rate: float = 0.003, decay: float = 1e-3
) -> AttentionModel:
    """Fit by Adam on random batches of documents, with a fixed seed."""
    random = np.random.default_rng(7)
    shapes = _PARAMETERS.items()
    parameters = {k: random.normal(0, s[0] ** -0.5, s) if not k.endswith("bias") else np.zeros(s) for k, s in shapes}
    model = AttentionModel(features.mean(axis=0), features.std(axis=0) + 0.02, parameters)
    first, second = ({k: np.zeros(s) for k, s in shapes} for _ in range(2))
    ends = np.append(starts[1:], len(features))
    for step in range(1, steps + 1):
        chosen = random.choice(len(labels), min(batch, len(labels)), replace=False)
        rows = np.concatenate([np.arange(starts[i], ends[i]) for i in chosen])
        sizes = ends[chosen] - starts[chosen]
        for k, g in model.gradients(features[rows], np.cumsum(sizes) - sizes, labels[chosen]).items():
            g = g + decay * parameters[k]
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.001 * (g * g - second[k])
            parameters[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def _training_passages(docs: DataFrame, labels: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages and labels of ``limit`` documents at most, chosen by a hash of their doc_id."""
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )

    def featured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, limit=CHUNK_BYTES):
            features, starts = passage_features(chunk.column("text").to_pylist())
            parts = np.split(features, starts[1:])
            yield pa.record_batch(
                {"doc_id": chunk.column("doc_id"), "label": chunk.column("label"), "features": [x.astype("<f4").tobytes() for x in parts]}
            )

    # The sample has a bounded number of small rows.
    chosen = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample.select(F.col("doc_id").cast("long"), "label")), "doc_id")
    found = chosen.mapInArrow(featured, "doc_id long, label double, features binary").collect()
    rows = sorted(found, key=lambda r: (r["doc_id"], r["features"]))
    parts = [np.frombuffer(r["features"], "<f4").reshape(-1, N_FEATURES) for r in rows]
    sizes = np.array([len(x) for x in parts], np.int64)
    features = np.concatenate(parts) if parts else np.zeros((0, N_FEATURES), np.float32)
    return features, np.cumsum(sizes) - sizes, np.array([r["label"] for r in rows], np.float64)


def score_quality(docs: DataFrame, labels: DataFrame, max_training_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """(doc_id, score, predicted, passages, worst_passage) of each whole text.

    ``labels`` has doc_id and label, 1 for good documents and 0 for others;
    labels that disagree about a document are averaged, null ones ignored.
    ``score`` runs from 0 to 1 and ``predicted`` is 1 from 0.5 on.
    ``worst_passage`` is the index of the passage with the most weight in the
    score. Null texts score like empty ones. Without any labels all scores
    are 0.5. Every input row gives one row.
    """
    features, starts, known = _training_passages(docs, labels, max_training_docs)
    model = train(features, starts, known) if len(known) else None

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, limit=CHUNK_BYTES):
            features, starts = passage_features(chunk.column("text").to_pylist())
            counts = np.diff(np.append(starts, len(features)))
            scores, heaviest = np.full(len(starts), 0.5), np.zeros(len(starts), np.int64)
            if model is not None:
                found = model.forward(features, starts)
                scores = found["scores"]
                heaviest = np.array([int(np.argmax(found["weights"][a : a + n])) for a, n in zip(starts, counts)])
            yield pa.record_batch(
                {
                    "doc_id": chunk.column("doc_id"),
                    "score": scores.astype(np.float64),
                    "predicted": (scores >= 0.5).astype(np.int32),
                    "passages": counts.astype(np.int32),
                    "worst_passage": heaviest.astype(np.int32),
                }
            )

    given = docs.select(F.col("doc_id").cast("long"), "text")
    return given.mapInArrow(scored, "doc_id long, score double, predicted int, passages int, worst_passage int")
