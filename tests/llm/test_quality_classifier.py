"""Held-out accuracy on made-up clean and spoilt texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tradeflow.llm.quality_classifier import FEATURES, features, fit, score


def made_up(n, seed):
    draw = random.Random(seed)
    for i in range(n):
        words = [draw.choice("the of ship sails over calm water tonight".split()) + draw.choice(["", "ly", ","]) for _ in range(60)]
        spoilt = i % 4 == 0
        yield i, " ".join(w.upper() + "!!" if spoilt else w for w in words), int(not spoilt)


def test_vectors_have_unit_length_and_do_not_depend_on_slices():
    texts = ["A b, b", None, "", "x " * 200_000, "A b, b"]
    vectors = {}
    for first, last, rows, places, values in features(pa.array(texts)):
        for row in range(last - first):
            mine = rows == row
            vectors[first + row] = dict(zip(places[mine].tolist(), values[mine].tolist()))
    assert len(vectors) == 5 and vectors[0] == vectors[4] and vectors[1] == vectors[2] == {0: 1.0}
    assert sum(v * v for v in vectors[3].values()) == pytest.approx(2)  # with the constant


def test_held_out_accuracy(spark):
    rows = list(made_up(400, 1))
    documents = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 5] + [(7, None)], "doc_id long, quality int")
    scores = {r.id: r.score for r in score(documents, fit(documents, labels, rows=250)).collect()}
    assert all((scores[i] >= 0.5) == q for i, _, q in rows if i % 5 == 0)


def test_odd_rows_and_no_labels(spark):
    documents = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "a")], "doc_id long, text string")
    weights = fit(documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert not weights.any()
    assert [r.score for r in score(documents, weights).collect()] == [0.5] * 4
    assert score(documents.limit(0), np.ones(FEATURES)).collect() == []
