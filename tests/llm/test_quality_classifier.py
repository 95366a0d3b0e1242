import numpy as np

from amity.llm import quality_classifier as qc


def test_gradients_agree_with_differences():
    random = np.random.default_rng(1)
    features, starts = random.normal(size=(7, qc.N_FEATURES)), np.array([0, 3, 4])
    labels = np.array([1.0, 0.0, 1.0])
    parameters = {k: random.normal(0, 0.2, s) for k, s in qc._PARAMETERS.items()}
    model = qc.AttentionModel(np.zeros(qc.N_FEATURES), np.ones(qc.N_FEATURES), parameters)

    def loss():
        p = model.forward(features, starts)["scores"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradients(features, starts, labels).items():
        at = tuple(n // 2 for n in gradient.shape)
        kept = parameters[name][at]
        parameters[name][at] = kept + 1e-5
        above = loss()
        parameters[name][at] = kept - 1e-5
        slope = (above - loss()) / 2e-5
        parameters[name][at] = kept
        assert abs(slope - gradient[at]) < 1e-6


def test_unseen_documents_are_told_apart(spark, documents, prose):
    good = [(i, prose(60 + i, i)) for i in range(300)]
    # Bad documents have one bad passage among good ones.
    bad = [(1000 + i, f"{prose(250, i)} {' '.join(w + '$$' for w in prose(200, i + 1).split())} {prose(250, i + 2)}") for i in range(100)]
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + bad if i % 2], "doc_id long, label int")
    found = qc.score_quality(documents(good + bad), labels).collect()
    assert len(found) == 400
    unseen = [r for r in found if r["doc_id"] % 2 == 0]
    right = [r["predicted"] == int(r["doc_id"] < 1000) for r in unseen]
    assert sum(right) >= 0.95 * len(right)


def test_odd_rows_missing_labels_and_empty_tables(spark, odd_documents):
    labels = spark.createDataFrame([(0, 1), (3, 0), (3, 1), (4, None), (None, 1)], "doc_id long, label int")
    found = qc.score_quality(odd_documents, labels).collect()
    assert len(found) == odd_documents.count()
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["score"] for r in qc.score_quality(odd_documents, labels.limit(0)).collect()} == {0.5}
    assert qc.score_quality(odd_documents.limit(0), labels).count() == 0
