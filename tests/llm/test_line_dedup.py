import random

from amity.llm import line_dedup


def slow_removal(rows, min_words):
    """Deletes each line of a stretch of min_words words or more that stands at an earlier place."""
    order = sorted(rows, key=lambda r: r[0])
    lines = {i: [line.strip() for line in t.split("\n")] for i, t in order}
    worded = {i: [n for n, line in enumerate(x) if line] for i, x in lines.items()}
    seen, dropped = set(), {i: set() for i in lines}
    for i, _ in order:
        own = worded[i]
        for a in range(len(own)):
            # Every stretch that begins here and is long enough.
            words = 0
            for b in range(a, len(own)):
                words += len(lines[i][own[b]].split())
                content = tuple(lines[i][n] for n in own[a : b + 1])
                if words >= min_words:
                    if content in seen:
                        dropped[i].update(range(own[a], own[b] + 1))
                    seen.add(content)
    return {i: "\n".join(line for n, line in enumerate(t.split("\n")) if n not in dropped[i]) for i, t in order}


def test_equals_brute_force(documents, prose):
    r = random.Random(5)
    pool = [prose(r.choice([1, 3, 8, 20, 60]), seed) for seed in range(40)]
    passages = [[r.choice(pool) for _ in range(r.randint(2, 8))] for _ in range(12)]
    rows = []
    for i in range(60):
        text = []
        for _ in range(r.randint(1, 4)):
            text += r.choice(passages) if r.random() < 0.6 else [prose(r.randint(1, 30), 1000 + r.randint(0, 10**6)), ""]
        rows.append((i, "\n".join(text)))
    docs = documents(rows)
    cleaned = line_dedup.remove_repeated_runs(docs, min_words=30)
    assert cleaned.columns == docs.columns
    found = {r["doc_id"]: r for r in cleaned.collect()}
    assert {i: f["text"] for i, f in found.items()} == slow_removal(rows, 30)
    assert all(f["n_chars"] == len(f["text"]) for f in found.values())


def test_short_repeats_stay_and_long_ones_go(documents, prose):
    notice, passage = prose(10, 1), prose(55, 2)
    texts = [f"{prose(60, 10 + i)}\n{notice}\n{passage}\n{prose(60, 20 + i)}" for i in range(3)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_runs(documents(list(enumerate(texts)))).collect()}
    assert found[0] == texts[0]
    assert passage not in found[1] and passage not in found[2]
    assert prose(60, 11) in found[1]


def test_odd_rows_and_empty_tables(odd_documents):
    found = line_dedup.remove_repeated_runs(odd_documents, count_column="removed")
    given = {(r["doc_id"], r["text"]) for r in odd_documents.collect()}
    assert found.count() == odd_documents.count()
    assert {(r["doc_id"], r["text"]) for r in found.collect()} == given
    assert line_dedup.remove_repeated_runs(odd_documents.limit(0)).count() == 0
