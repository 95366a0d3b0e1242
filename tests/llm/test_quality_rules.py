import re

from amity.llm import quality_rules


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    places = {}
    for i, w in enumerate(windows):
        places.setdefault(w, []).append(i)
    covered = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_equal_brute_force(documents, odd_documents, prose):
    repeated = "\n".join([prose(20, 1), prose(5, 2), prose(20, 1), "# a | b", prose(5, 2)])
    docs = odd_documents.unionByName(documents([(100, repeated), (101, "a b a b a b a b"), (102, "é 🙂 é 🙂 é 🙂")]))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = quality_rules.text_statistics(docs).select(*columns).collect()
    assert sorted(map(tuple, found)) == sorted(slow_counts(r["text"]) for r in docs.collect())


def test_junk_is_an_outlier_and_prose_is_not(documents, prose):
    rows = [(i, prose(80 + 5 * i, i)) for i in range(200)]
    junk = [(1000 + i, " ".join(w + "#$%" for w in prose(100, 500 + i).split())) for i in range(20)]
    junk += [(2000 + i, prose(100, 700 + i).upper()) for i in range(20)]
    docs = documents(rows).unionByName(documents(junk))
    verdicts = {r["doc_id"]: r["kept"] for r in quality_rules.judge_documents(docs).collect()}
    assert all(verdicts[i] for i, _ in rows)
    assert not any(verdicts[i] for i, _ in junk)
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _ in rows}


def test_sources_with_nearly_half_junk_lose_all_of_it(documents, prose):
    # Made-up junk, all of one kind: 35% of source a and 45% of source b.
    good = [(i, prose(80 + 5 * i, i)) for i in range(130)]
    symbols = [(1000 + i, " ".join(w + "#$%" for w in prose(100, 500 + i).split())) for i in range(70)]
    capitals = [(2000 + i, prose(100, 700 + i).upper()) for i in range(106)]
    docs = documents(good + symbols).unionByName(documents([(i + 5000, t) for i, t in good] + capitals, source="b"))
    kept = {r["doc_id"] for r in quality_rules.judge_documents(docs).where("kept").collect()}
    assert kept == {i for i, _ in good} | {i + 5000 for i, _ in good}


def test_odd_rows_and_empty_tables(odd_documents):
    judged = quality_rules.judge_documents(odd_documents)
    assert judged.count() == odd_documents.count()
    assert judged.where("kept is null or base_failed is null").count() == 0
    assert quality_rules.judge_documents(odd_documents.select("doc_id", "text")).count() == odd_documents.count()
    assert quality_rules.keep_good_documents(odd_documents.limit(0)).count() == 0
