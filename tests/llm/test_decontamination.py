from pyspark.sql import functions as F

from amity.llm import decontamination


def items(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


QUESTION = "A farmer named Lucy has 12 apples and gives 5 apples to Peter before Lucy walks 3 km home. How many apples are left?"


def test_words_get_their_type():
    kinds = {w: decontamination.classify(w)[1] for w in ("12", "$3.50,", "km", "Lucy", "apples", "USA")}
    assert kinds == {
        "12": decontamination.NUMBER,
        "$3.50,": decontamination.NUMBER,
        "km": decontamination.UNIT,
        "Lucy": decontamination.NAME,
        "apples": decontamination.LITERAL,
        "USA": decontamination.LITERAL,
    }


def test_copies_and_changed_parameters_are_found(spark, documents, prose):
    changed = QUESTION.replace("12", "40").replace("5", "7").replace("Lucy", "Anna").replace("Peter", "Omar").replace("km", "miles")
    inside = f"{prose(50, 1)}. {QUESTION.upper().lower()} {prose(50, 2)}"
    docs = documents([(1, f"{prose(40, 3)}\n{QUESTION}\n{prose(40, 4)}"), (2, changed), (3, prose(300, 5)), (4, None), (5, inside)])
    found = {r["doc_id"]: r for r in decontamination.contaminated_pairs(docs, items(spark, QUESTION, prose(20, 9), None)).collect()}
    assert {1, 2} <= set(found) and not {3, 4} & set(found)
    assert found[5]["share"] == 1  # in lower case
    assert found[1]["share"] == 1 and found[1]["changed_slots"] == 0
    assert found[2]["changed_slots"] == 5  # 12, 5, Lucy, Peter and km


def test_inconsistent_slots_do_not_match(spark, documents):
    item = "we saw that Anna met Ben while Anna told us how Ben asked why Anna left and Ben stayed there with us"
    other = "we saw that Carl met Dora while Emil told us how Fay asked why Gina left and Hugo stayed there with us"
    same = "we saw that Carl met Dora while Carl told us how Dora asked why Carl left and Dora stayed there with us"
    found = decontamination.contaminated_pairs(documents([(1, other), (2, same)]), items(spark, item)).collect()
    assert [r["doc_id"] for r in found] == [2]


def test_a_copy_beside_a_variant_is_found(spark, documents):
    variant = QUESTION.replace("12", "40").replace("5", "7").replace("Lucy", "Anna").replace("Peter", "Omar")
    docs = documents([(1, f"{QUESTION} {variant}"), (2, f"{variant}\n{QUESTION}\n{variant.replace('40', '90')}")])
    found = decontamination.contaminated_pairs(docs, items(spark, QUESTION)).collect()
    assert {(r["doc_id"], r["share"], r["changed_slots"]) for r in found} == {(1, 1.0, 0), (2, 1.0, 0)}


def test_short_items_and_items_of_numbers_are_found(spark, documents, prose):
    texts = ["What is the capital of France?", "12 + 7 = 19, 30 - 4 = 26, 8 * 8 = 64", "法国的首都在哪里？", "法国的首都是哪一座城市？", "Yes"]
    docs = documents([*[(i, f"{prose(30, i)}. {t} {prose(30, 50 + i)}") for i, t in enumerate(texts)], (9, "今天我们谈谈。法国的首都在哪里？谁知道。")])
    found = decontamination.contaminated_pairs(docs, items(spark, *texts)).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1), (2, 2), (3, 3), (9, 2)}


def test_very_short_items_are_found_as_sentences(spark, documents, prose):
    texts = ["What is 2+2?", "the cat", "Yes"]
    inside = [f"{prose(30, 1)}. What is 2+2? {prose(30, 2)}", f"{prose(9, 3)}\nThe cat\n{prose(9, 4)}", "We saw the cat there. Yes. Yes", "what is 2+2"]
    found = decontamination.contaminated_pairs(documents(list(enumerate(inside))), items(spark, *texts)).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1), (3, 0)}


def test_documents_are_dropped_one_by_one(spark, documents, prose):
    clean = [(7, prose(50, 1)), (None, prose(50, 2)), (None, None)]
    docs = documents([*clean, (7, QUESTION), (None, QUESTION)]).withColumns({"found_doc": F.lit(1), "row_key": F.lit(2)})
    kept = decontamination.drop_contaminated(docs, items(spark, QUESTION))
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == set(clean)


def test_names_that_begin_sentences_can_change(spark, documents):
    item = (
        "Tom has 12 apples in a large basket at home. Tom then buys 5 more apples at the market near the old bridge."
        " Ann eats 3 of the apples before dinner. How many apples are left in the basket now?"
    )
    changed = item.replace("Tom", "Omar").replace("Ann", "Lucy").replace("12", "31")
    found = decontamination.contaminated_pairs(documents([(1, changed), (2, item.upper())]), items(spark, item)).collect()
    assert {r["doc_id"]: r["changed_slots"] for r in found} == {1: 3, 2: 0}


def test_drop_keeps_columns_and_clean_rows(spark, documents, odd_documents, prose):
    docs = odd_documents.unionByName(documents([(50, f"{prose(9, 1)} {QUESTION}")]))
    kept = decontamination.drop_contaminated(docs, items(spark, QUESTION))
    assert kept.columns == docs.columns
    assert kept.count() == odd_documents.count()
    assert decontamination.drop_contaminated(docs, items(spark, QUESTION).limit(0)).count() == docs.count()
    assert decontamination.drop_contaminated(docs.limit(0), items(spark, QUESTION)).count() == 0
