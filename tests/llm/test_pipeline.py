import os

import pytest

import corpus_pipeline
from amity.llm import byte_bpe
from amity.llm.queries import tokenizer_file


@pytest.fixture
def folder(spark, tmp_path, documents, prose):
    """Made-up documents: good ones, junk, a near copy, a shared passage and a benchmark question."""
    question, passage = prose(30, 900), prose(60, 901)
    near = prose(400, 1).split()
    near[200] = "changed"
    rows = [(i, prose(400, i)) for i in range(60)]
    rows += [
        (100, " ".join(near)),
        (101, f"{prose(100, 101)}\n{passage}\n{prose(100, 102)}"),
        (102, f"{prose(100, 103)}\n{passage}\n{prose(100, 104)}"),
        (103, f"{prose(100, 105)}\n{question}\n{prose(100, 106)}"),
        (104, " ".join(w + "###" for w in prose(100, 107).split())),
        (105, "too short"),
        (106, None),
    ]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), passage


def test_each_stage_takes_effect(spark, folder):
    path, passage = folder
    found = corpus_pipeline.run(spark, path)
    kept = {r["doc_id"]: r["text"] for r in byte_bpe.decode_documents(found, tokenizer_file("byte_bpe_multi_50k.tiktoken")).collect()}
    assert set(kept) == {*range(60), 101, 102}
    assert passage in kept[101] and passage not in kept[102]


def test_stages_keep_the_columns_and_take_empty_tables(spark, folder):
    docs = spark.read.parquet(os.path.join(folder[0], "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder[0]).columns == docs.columns
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), folder[0]).count() == 0
