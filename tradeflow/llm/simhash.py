"""SimHash near-duplicates, compared at the anchors of a covering code.

A document's fingerprint holds the majority bits of its word shingles' hashes.
Its 64 bits are three words of the binary Golay code's space, the last filled
up with zeros; there every word lies within 3 bits of exactly one codeword.
Three codewords are an anchor.  Each fingerprint goes to the anchors nearest to
itself and to everything within half the allowed distance.  Two fingerprints
within that distance have a value halfway between them, so they always meet at
the anchor nearest to it.

A fingerprint has at most 2,080 others within 2 bits, so links grow with the
number of distinct fingerprints however many documents share one.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tradeflow.llm.components import connected_components
from tradeflow.llm.text import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

CODE_BITS = 23
CHECK_BITS = 11
CODE_RADIUS = 3
CODE_POLYNOMIAL = 0b110001110101  # generates the binary Golay code


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """Eight bytes; a bit is set where it is set in over half of the shingles' hashes.

    Words are split at ASCII white space, A-Z in lower case.  A text shorter
    than a shingle is one shingle; one without words gives zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return bytes(8)
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i : len(words) - size + 1 + i] for i in range(size))))
    ones = np.zeros(64, np.int64)
    count = len(words) - size + 1
    for _ in range(0, count, 1 << 16):  # bounded memory for very long texts
        part = b"".join(xxh64_digest(shingle, seed) for seed, shingle in zip(repeat(HASH_SEED, 1 << 16), shingles))
        ones += np.unpackbits(np.frombuffer(part, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > count).tobytes()


def fingerprints(documents: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint as a signed 64-bit number) of every document."""
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def task(batches):
        for batch in batches:
            prints = b"".join(simhash(text.as_py(), shingle_words) for text in batch.column(1))
            numbers = np.frombuffer(prints, ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(numbers)], ["id", "fingerprint"])

    return texts.mapInArrow(task, f"id {texts.schema['id'].dataType.simpleString()}, fingerprint long")


def _syndrome(word: int) -> int:
    """Remainder modulo the code's polynomial: zero for codewords."""
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= CODE_POLYNOMIAL << (bit - CHECK_BITS)
    return word


@lru_cache
def _code_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders by a word's upper 12 bits, and by remainder the bits to flip to reach the nearest codeword."""
    upper = np.array([_syndrome(bits << CHECK_BITS) for bits in range(1 << (CODE_BITS - CHECK_BITS))], np.int64)
    flips = np.zeros(1 << CHECK_BITS, np.int64)
    for weight in range(CODE_RADIUS + 1):
        for bits in combinations(range(CODE_BITS), weight):
            word = sum(1 << bit for bit in bits)
            flips[_syndrome(word)] = word
    return upper, flips


def anchors(fingerprint: int | np.ndarray, beyond: int) -> np.ndarray:
    """Anchors nearest to a fingerprint and to everything within ``beyond`` bits of it, with repeats.

    An array of fingerprints gives a row for each.
    """
    changes = [sum(1 << bit for bit in bits) for count in range(beyond + 1) for bits in combinations(range(64), count)]
    around = np.asarray(fingerprint, np.int64).view(np.uint64)[..., None] ^ np.array(changes, np.uint64)
    upper, flips = _code_tables()
    found = np.zeros(around.shape, np.int64)
    for start in range(0, 64, CODE_BITS):
        word = (around >> start & (1 << CODE_BITS) - 1).astype(np.int64)
        codeword = word ^ flips[upper[word >> CHECK_BITS] ^ word & (1 << CHECK_BITS) - 1]
        found = found << (CODE_BITS - CHECK_BITS) | codeword >> CHECK_BITS  # the upper bits name a codeword
    return found


def _at_anchors(prints: DataFrame, beyond: int) -> DataFrame:
    """(anchor, fingerprint, id) once for each anchor that a fingerprint goes to."""

    def task(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = np.sort(anchors(part.column("fingerprint").to_numpy(), beyond), axis=1)
                new = np.ones(found.shape, bool)
                new[:, 1:] = found[:, 1:] != found[:, :-1]
                rows = pa.array(np.nonzero(new)[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[new]), part.column("fingerprint").take(rows), part.column("id").take(rows)],
                    ["anchor", "fingerprint", "id"],
                )

    kind = prints.schema["id"].dataType.simpleString()
    return prints.select("fingerprint", "id").mapInArrow(task, f"anchor long, fingerprint long, id {kind}")


def near_duplicates(
    spark: SparkSession, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """(id, fingerprint, component) of every row; the component is the smallest id it reaches.

    Documents are linked where their fingerprints differ in at most
    ``max_bits`` bits.  Null, empty and blank texts have fingerprint zero and
    link like any other.  Repeated rows stay; rows whose group has only null
    ids get a null component.  Other columns are ignored.
    """
    prints = materialize(spark, fingerprints(documents, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    placed = _at_anchors(distinct, (max_bits + 1) // 2)
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    met = (F.col("a.anchor") == F.col("b.anchor")) & (F.col("a.fingerprint") > F.col("b.fingerprint"))
    links = placed.alias("a").join(placed.alias("b"), met & near)
    components = connected_components(spark, links.select(F.col("a.id").alias("node"), F.col("b.id").alias("other")))
    named = distinct.withColumnRenamed("id", "node").join(components, "node", "left")
    named = named.select("fingerprint", F.coalesce("component", "node").alias("component"))
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component")


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document id of its near-duplicate group."""
    found = near_duplicates(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
