import numpy as np

from amity.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int"


def codes_by_search(rows, parts, entries, rounds):
    """Compares every part with every entry."""
    levels = np.floor(np.array([v for _, v, _ in rows], np.float32).astype(float) * 256).astype(np.int64).reshape(len(rows), parts, -1)
    books = levels[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distance = ((levels[:, :, None] - books[None]) ** 2).sum(axis=3)
        code = distance.argmin(axis=2)
        if step < rounds:
            for part in range(parts):
                for entry in range(books.shape[1]):
                    members = levels[code[:, part] == entry, part]
                    if len(members):
                        books[part, entry] = members.sum(axis=0) // len(members)
    return code, distance.min(axis=2).sum(axis=1), books


def test_equals_a_search_of_all_entries(spark):
    r = np.random.default_rng(5)
    centres = r.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + r.normal(scale=0.3, size=12)).tolist(), i % 5 or None) for i in range(700)]
    rows += [(1000 + i, [0.5] * 12, 9) for i in range(300)]  # one vector many times
    found, books = vector_codes.encode_vectors(spark.createDataFrame(rows, VECTORS).repartition(5), parts=4, entries=16, rounds=2)
    code, error, expected = codes_by_search(rows, 4, 16, 2)
    assert (books == expected).all()
    found = {r["vec_id"]: r for r in vector_codes.with_group_errors(found).collect()}
    assert len(found) == len(rows)
    for (i, _, label), own_code, own_error in zip(rows, code, error):
        assert (list(found[i]["code"]), found[i]["error"], found[i]["label"]) == (own_code.tolist(), own_error, label)
    sums = {label: int(error[[x == label for _, _, x in rows]].sum()) for _, _, label in rows}
    assert all(r["label_error"] == sums[r["label"]] for r in found.values())


def test_odd_vectors(spark):
    good = [0.1, -0.2, 0.3, 0.4]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [None, 1.0, 1.0, 1.0], [nan, 1.0, 1.0, 1.0], [-inf, 1.0, 1.0, 1.0], [1.0] * 3, [1.0] * 8, [1e30, 0.0, 0.0, 0.0]]
    table = spark.createDataFrame([(1, good, 1), (1, good, 1), (None, good, None), *[(i + 2, v, 1) for i, v in enumerate(odd)]], VECTORS)
    found, books = vector_codes.encode_vectors(table.selectExpr("*", "'given' as code", "1 as error"), parts=2, entries=8)
    assert sorted(str(r["vec_id"]) for r in found.collect()) == ["1", "1", "None"]
    assert books.shape == (2, 3, 2)
    empty, books = vector_codes.encode_vectors(table.limit(0))
    assert vector_codes.with_group_errors(empty).count() == 0 and books.size == 0


def test_hilbert_neighbours_touch():
    grid = np.array([(x, y) for x in range(16) for y in range(16)])
    along = grid[np.argsort(vector_codes.hilbert_ranks(grid, bits=4))]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()
