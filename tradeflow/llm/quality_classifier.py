"""A quality classifier: hashed word n-grams, logistic regression, FTRL-proximal updates.

Words and runs of punctuation, with their case, and pairs of neighbours are
hashed to ``FEATURES`` places.  A text is a sparse vector of unit length over
them, and its score is the logistic function of one dot product.  Training
sees a bounded sample of the labelled documents, so the weights are small
enough to send to every task; scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.text import ALPHANUMERIC, LOWER, NOT_SPACE, mix, prefix_sums, runs, substring_hashes, text_slices

FEATURES = 1 << 18
TRAINING_ROWS = 10_000  # most labelled documents that training reads
PASSES = 4
THRESHOLD = 0.3

# Learning rate, its smoothing, and the penalties on the sum and the squares of the weights.
ALPHA, BETA, LASSO, RIDGE = 2.0, 1.0, 0.01, 0.0

# 1 for letters and digits, 2 for punctuation, 0 for white space.
KINDS = np.where(NOT_SPACE, np.where(ALPHANUMERIC[LOWER], 1, 2), 0).astype(np.uint8)


def features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of rows with the (row, feature, value) of their sparse vectors, in row order.

    A value is the root of the feature's share in the text; place 0 is the constant 1.
    """
    for first, last, data, starts in text_slices(column):
        begin, end = runs(KINDS[data], starts[:-1][starts[:-1] < len(data)])
        words = substring_hashes(prefix_sums(data), begin, end)
        owner = np.searchsorted(starts, begin, "right") - 1
        paired = owner[1:] == owner[:-1]
        pairs = mix(words[:-1] * np.uint64(3) + words[1:])[paired]
        rows = np.concatenate([owner, owner[1:][paired]])
        places = np.concatenate([words, pairs]) % np.uint64(FEATURES - 1) + np.uint64(1)
        keys, counts = np.unique(rows * FEATURES + places.astype(np.int64), return_counts=True)
        total = np.bincount(rows, minlength=last - first)
        keys = np.concatenate([np.arange(last - first) * FEATURES, keys])
        order = np.argsort(keys, kind="stable")
        rows = keys[order] // FEATURES
        values = np.concatenate([np.ones(last - first), np.sqrt(counts / total[keys[last - first :] // FEATURES])])[order]
        yield first, last, rows, keys[order] % FEATURES, values


def train(examples: Iterable[tuple[np.ndarray, np.ndarray, int]], passes: int = PASSES) -> np.ndarray:
    """Weights after going ``passes`` times over (features, values, label), following the regularised leader.

    Either label counts for half in total, however rare it is.
    """
    examples = list(examples)
    share = np.bincount([label for *_, label in examples], minlength=2) / max(len(examples), 1)
    lead, squares = np.zeros(FEATURES), np.zeros(FEATURES)

    def weights(at):
        pull = np.sign(lead[at]) * LASSO - lead[at]
        return np.where(np.abs(lead[at]) <= LASSO, 0.0, pull / ((BETA + np.sqrt(squares[at])) / ALPHA + RIDGE))

    for turn in range(passes):
        for i in np.random.default_rng(turn).permutation(len(examples)):
            at, values, label = examples[i]
            now = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(now @ values, -30, 30))) - label) * values / (2 * share[label])
            lead[at] += slope - (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / ALPHA * now
            squares[at] += slope**2
    return weights(np.arange(FEATURES))


def fit(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", rows: int = TRAINING_ROWS,
) -> np.ndarray:
    """Train on at most ``rows`` labelled documents, drawn by a hash of their id.

    Null labels are left out.  Without any label every weight is zero and
    every score is one half.
    """
    chosen = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(rows)  # so many rows at most are sent to every task
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.join(F.broadcast(chosen), "id").select("id", "text", "label")

    def vectors(batches):
        for batch in batches:
            for first, last, owner, places, values in features(batch.column("text")):
                bounds = pa.array(np.searchsorted(owner, np.arange(last - first + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(first, last - first), batch.column("label").slice(first, last - first),
                        pa.ListArray.from_arrays(bounds, pa.array(places, pa.int32())),
                        pa.ListArray.from_arrays(bounds, pa.array(values, pa.float32())),
                    ],
                    ["id", "label", "places", "values"],
                )

    def learn(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = pd.concat([pd.DataFrame({"id": [], "label": [], "places": [], "values": []}), *parts])
        examples = examples.sort_values(["id", "label"], kind="stable")
        weights = train(zip(examples["places"], examples["values"], examples["label"].astype(int)))
        used = np.flatnonzero(weights)
        yield pd.DataFrame({"place": used, "weight": weights[used]})

    kind = texts.schema["id"].dataType.simpleString()
    sample = texts.mapInArrow(vectors, f"id {kind}, label int, places array<int>, values array<float>")
    learned = sample.repartition(1).mapInPandas(learn, "place long, weight double").toPandas()
    weights = np.zeros(FEATURES)
    weights[learned["place"].to_numpy(np.int64)] = learned["weight"]
    return weights


def score(documents: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row; null and empty texts get the constant's score, repeated rows stay."""
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def task(batches):
        for batch in batches:
            for first, last, rows, places, values in features(batch.column("text")):
                sums = np.bincount(rows, shared.value[places] * values, last - first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, last - first), pa.array(1 / (1 + np.exp(-sums)))], ["id", "score"]
                )

    return texts.mapInArrow(task, f"id {texts.schema['id'].dataType.simpleString()}, score double")


def quality_score_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score; one in five documents, by a checksum of its id, is held out of training."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    weights = fit(documents, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    return score(documents, weights).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
