from amity.llm import license_scan


def test_each_notice_is_found_wherever_it_stands(spark, documents, prose):
    rows, expected = [], set()
    for n, (name, notice) in enumerate(license_scan.NOTICES):
        for shift in range(9):
            i = n * 100 + shift
            rows.append((i, f"{prose(40 + shift, i)}\n{notice.upper() if shift % 2 else notice} {prose(30, i + 7)}"))
            expected.add((i, name))
    both = "Released under the MIT License. Licensed under the Apache License, Version 2.0."
    rows += [(9000, prose(500, 1)), (9001, both), (9002, "licensed under the stars")]
    expected |= {(9001, "MIT"), (9001, "Apache-2.0")}
    found = license_scan.scan_licenses(documents(rows), license_scan.notice_templates(spark)).collect()
    assert {(r["doc_id"], r["license_id"]) for r in found} == expected
    assert all(r["containment"] >= 0.8 for r in found)


def test_odd_rows_and_empty_tables(spark, odd_documents):
    notices = license_scan.notice_templates(spark)
    assert license_scan.scan_licenses(odd_documents, notices).count() == 0
    assert license_scan.scan_licenses(odd_documents.limit(0), notices).count() == 0
    assert license_scan.scan_licenses(odd_documents, notices.limit(0)).count() == 0


def test_altered_notices_are_found(spark, documents, prose):
    """One word in 25 is another one, but none that tells one licence from another."""
    telling = {"Library", "Lesser", "Affero", "1,", "2", "2.1", "3"}
    long = [(name, text.split()) for name, text in license_scan.NOTICES if len(text.split()) > 20]
    rows = []
    for n, (_, words) in enumerate(long):
        for shift in range(5):
            changed = ["Examplecorp" if i % 25 == 4 * shift + 3 and w not in telling else w for i, w in enumerate(words)]
            rows.append((n * 10 + shift, f"{prose(33 + shift, n)} {' '.join(changed)} {prose(50, n + 50)}"))
    found = license_scan.scan_licenses(documents(rows), license_scan.notice_templates(spark)).collect()
    by_doc = {(r["doc_id"], r["license_id"]) for r in found}
    assert [i for i, _ in rows if (i, long[i // 10][0]) not in by_doc] == []


def test_a_text_of_three_clauses_is_not_one_of_two(spark, documents):
    notices = dict(license_scan.NOTICES)
    two, three = notices["BSD-2-Clause"], notices["BSD-3-Clause"]
    theirs = three.replace("the copyright holder nor", "Example Inc. nor")
    docs = documents([(1, f"Copyright 2001 Example Inc. All rights reserved. {two}"), (2, three), (3, theirs)])
    found = {(r["doc_id"], r["license_id"]) for r in license_scan.scan_licenses(docs, license_scan.notice_templates(spark)).collect()}
    assert found == {(1, "BSD-2-Clause"), (1, "LicenseRef-all-rights-reserved"), (2, "BSD-3-Clause"), (3, "BSD-3-Clause")}


def test_words_far_apart_make_no_notice(spark, documents, prose):
    halves = "This work is licensed under the GNU", "General Public License, version 3."
    docs = documents([(1, f"{halves[0]} {prose(400, 1)} {halves[1]}"), (2, f"{prose(400, 2)} {' '.join(halves)}")])
    found = license_scan.scan_licenses(docs, license_scan.notice_templates(spark)).collect()
    assert [(r["doc_id"], r["license_id"]) for r in found] == [(2, "GPL-3.0")]


def test_only_what_was_found_is_dealt_out(spark, documents, monkeypatch):
    """Windows are many and looked up once per band, so the templates go to them, whatever their estimated size."""
    plans, stage = {}, license_scan.stage

    def recorded(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stage(df, name)

    monkeypatch.setattr(license_scan, "stage", recorded)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        license_scan.scan_licenses(documents([(1, "Released under the MIT License.")]), license_scan.notice_templates(spark))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = plans["retrieved-windows"]
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
