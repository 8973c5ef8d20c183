"""Benchmark decontamination: find spans of benchmark items in documents by winnowing.

Both sides hash every run of ``GRAM_WORDS`` words and keep the smallest hash of
each sliding window.  Any span of ``SPAN_WORDS`` words that a document shares
with an item holds such a window, so both sides keep the same hash at the same
place in it.  Equal fingerprints are joined and then extended word by word; a
hit counts where at least ``SPAN_WORDS`` words in a row are equal.  Items with
fewer words match as a whole.

The join's document side is thinned by a bit table of the items' fingerprints.
The table has a fixed size; with a very large benchmark it fills up and thins
less, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.text import ALPHANUMERIC, LOWER, bit_table, mix, prefix_sums, runs, substring_hashes, text_slices

SPAN_WORDS = 10
GRAM_WORDS = 5
SIEVE_BITS = 22

FINGERPRINTS = "id {id}, version long, words long, hash long, position long, context array<long>"


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; positions near the end wrap and are not used."""
    total = np.full(len(words), size, np.uint64)
    for step in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.roll(words, -step)
    return mix(total)


def _winnowed(grams: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Positions that hold the smallest hash of a window; ``room``: words from there to the text's end."""
    width = SPAN_WORDS - GRAM_WORDS + 1
    least = grams.copy()
    for step in range(1, width):
        least = np.minimum(least, np.roll(grams, -step))
    least[room < SPAN_WORDS] = 0  # the window would leave the text
    most = least.copy()
    for step in range(1, width):
        most[step:] = np.maximum(most[step:], least[:-step])
    return np.flatnonzero((most == grams) & (room >= GRAM_WORDS))


def _fingerprints(batches, lengths: list[int], sieve: np.ndarray | None, whole: bool) -> Iterator[pa.RecordBatch]:
    """One row per text with its word count, then one per fingerprint with the words around it.

    lengths: word counts of the short items, looked up at every position.
    whole: the texts are items, so short ones match only as a whole.
    """
    reach = np.arange(-1, GRAM_WORDS - SPAN_WORDS - 1, -1).tolist() + list(range(SPAN_WORDS))
    outside = np.uint64(1 if whole else 0)  # never equal to the other side's
    for batch in batches:
        ids = batch.column(0)
        for first, last, data, starts in text_slices(batch.column(1)):
            data = LOWER[data]
            sums = prefix_sums(data)
            begin, end = runs(ALPHANUMERIC[data], starts[:-1][starts[:-1] < len(data)])
            words = substring_hashes(sums, begin, end) | np.uint64(2)
            bounds = np.searchsorted(begin, starts)
            owner = np.repeat(np.arange(last - first), np.diff(bounds))
            at = np.arange(len(words))
            room = bounds[owner + 1] - at
            found, hashes = [], []
            if len(words):
                grams = _grams(words, GRAM_WORDS)
                found.append(_winnowed(grams, room))
                hashes.append(grams[found[0]])
                for size in lengths:
                    fits = (room == size) & (at == bounds[owner]) if whole else room >= size
                    found.append(np.flatnonzero(fits))
                    hashes.append(_grams(words, size)[found[-1]] ^ np.uint64(size))
            found = np.concatenate(found) if found else np.zeros(0, np.int64)
            hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
            if sieve is not None:
                passed = sieve[hashes & np.uint64(len(sieve) - 1)]
                found, hashes = found[passed], hashes[passed]
            near = found[:, None] + np.array(reach)
            inside = (near >= bounds[owner[found]][:, None]) & (near < bounds[owner[found] + 1][:, None])
            context = np.where(inside, words[np.clip(near, 0, max(len(words) - 1, 0))], outside) if len(found) else np.zeros((0, 1), np.uint64)
            version = substring_hashes(sums, starts[:-1], starts[1:])
            rows = np.concatenate([np.arange(last - first), owner[found]]).astype(np.int64)
            blank = np.arange(len(rows)) < last - first
            pad = np.zeros(last - first, np.int64)
            offsets = np.concatenate([pad, np.arange(len(found) + 1) * context.shape[1]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(first, last - first).take(pa.array(rows)),
                    pa.array(version[rows].view(np.int64)),
                    pa.array(np.diff(bounds)[rows]),
                    pa.array(np.concatenate([pad, hashes.view(np.int64)]), mask=blank),
                    pa.array(np.concatenate([pad, found - bounds[owner[found]]])),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(context.ravel().view(np.int64))),
                ],
                ["id", "version", "words", "hash", "position", "context"],
            )


def fingerprints(texts: DataFrame, id_col: str, text_col: str, lengths=(), sieve=None, whole=False) -> DataFrame:
    """Winnowed fingerprints of every whole text, and a row without hash for the text itself."""
    texts = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = FINGERPRINTS.format(id=texts.schema["id"].dataType.simpleString())
    return texts.mapInArrow(lambda batches: _fingerprints(batches, list(lengths), sieve, whole), schema)


def _matches(here: str, there: str, first: int, count: int):
    """How many of ``count`` context words from ``first`` on are equal, up to the first that isn't."""
    same = F.zip_with(F.slice(here, first, count), F.slice(there, first, count), lambda a, b: a == b)
    unequal = F.array_position(same, False)
    return F.when(unequal == 0, count).otherwise(unequal - 1)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Per document: ``words``, the word ranges it shares (``spans``), and the ``items`` they come from.

    Null and wordless texts have no words and match nothing, on either side.
    Rows equal in id and text are reported once; a null id is an id like any
    other, and a null item id is reported as an empty string.  Other columns
    are ignored.  An empty benchmark leaves every document clean.
    """
    words = F.regexp_count(F.translate(item_text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    lengths = sorted(row[0] for row in benchmark.select(words.alias("n")).where(f"n between 1 and {SPAN_WORDS - 1}").distinct().collect())
    items = fingerprints(benchmark, item_col, item_text_col, lengths, whole=True).where("hash is not null")
    items = items.select(
        "hash", F.coalesce(F.col("id").cast("string"), F.lit("")).alias("item"), F.col("context").alias("item_context"),
        F.least("words", F.lit(SPAN_WORDS)).alias("needed"),
    ).distinct()
    sieve = bit_table(items, F.col("hash"), SIEVE_BITS)

    left, right = SPAN_WORDS - GRAM_WORDS, SPAN_WORDS
    hits = (
        fingerprints(documents, id_col, text_col, lengths, sieve)
        .join(items, "hash", "left")
        .withColumn("before", _matches("context", "item_context", 1, left))
        .withColumn("after", _matches("context", "item_context", left + 1, right))
    )
    is_hit = F.col("before") + F.col("after") >= F.col("needed")
    span = F.struct((F.col("position") - F.col("before")).alias("start"), (F.col("position") + F.col("after")).alias("end"))
    return hits.groupBy("id", "version").agg(
        F.max("words").alias("words"),
        F.sort_array(F.collect_set(F.when(is_hit, span))).alias("spans"),
        F.sort_array(F.collect_set(F.when(is_hit, F.col("item")))).alias("items"),
    ).drop("version").withColumnRenamed("id", id_col)


def covered(spans: str):
    """Number of positions that sorted (start, end) spans cover together."""
    start = F.struct(F.lit(0).cast("long").alias("count"), F.lit(0).cast("long").alias("reach"))
    step = lambda done, span: F.struct(
        (done["count"] + F.greatest(F.lit(0).cast("long"), span["end"] - F.greatest(span["start"], done["reach"]))).alias("count"),
        F.greatest(done["reach"], span["end"]).alias("reach"),
    )
    return F.aggregate(spans, start, step, lambda done: done["count"])


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the number of its words inside benchmark passages and the items they come from."""
    found = find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        F.col("words").alias("n_words"),
        covered("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )
