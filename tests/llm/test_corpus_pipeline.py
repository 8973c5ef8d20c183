"""The stages one after the other on a small made-up corpus whose outcome is known."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    clean = {i: " ".join(f"w{i}x{j}" for j in range(40 + i % 7)) for i in range(60)}
    passage = "this exact question is part of the benchmark and nothing else"
    rows = [(i, text, f"s{i % 2}") for i, text in clean.items()]
    rows += [(100, "too short", "s0"), (101, clean[3], "s1"), (102, f"{clean[1]} {passage}", "s0"), (103, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    documents = spark.read.parquet(f"{scratch}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        documents = stage(spark, documents, scratch)
        assert documents.columns == ["doc_id", "text", "source"]
        left.append({r.doc_id for r in documents.collect()})
    assert left == [{*clean, 101, 102}, {*clean, 102}, {*clean}]
    result = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in result} <= {*clean} and len(result) == pytest.approx(90, abs=4)
    assert sum(r.n_tokens for r in result) == max(r.start + r.n_tokens for r in result)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(40))
    rows = [(1, text(1)), (1, text(1)), (2, text(1)), (3, text(3)), (None, text(3)), (None, text(4)), (None, text(4)), (None, text(5))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.keep_one_of_near_duplicates(spark, table, "")
    assert found.columns == table.columns
    assert sorted(map(tuple, found.collect()), key=lambda row: row[1]) == [(1, text(1)), (3, text(3)), (None, text(4)), (None, text(5))]


def test_columns_may_have_any_names(spark):
    names = ["component", "row", "document", "id", "turns", "times", "size", "listed_id"]
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(40)), "s", *names) for i in range(20)]
    table = spark.createDataFrame(rows, ", ".join(["doc_id long, text string, source string", *(f"{name} string" for name in names)]))
    for stage in (corpus_pipeline.keep_good_documents, corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.mix_to_weights):
        found = stage(spark, table, "")
        assert found.columns == table.columns
        assert {tuple(row) for row in found.collect()} == set(rows)
