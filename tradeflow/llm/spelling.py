"""Spelling variants: rare words next to a much more frequent word that differs by one letter.

Words are compared through a bit-sliced index.  For every position and letter it
holds one bit per word, so one pass over a word's letters finds all indexed
words with no error and with one replaced, missing or additional letter, many at
once.

To spread the search, each word is filed under what is left of it when one of
four stretches of letters is taken out.  Two words one letter apart agree
outside the stretch with the difference, so they meet there, and words that
meet share three quarters of their letters: no frequent ending or beginning
brings many words together.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.text import materialize

MIN_LETTERS = 6
MIN_COUNT = 5
MIN_RATIO = 5
STRETCHES = 4
BLOCK_WORDS = 1024
BLOCK_LETTERS = 1 << 15


class PositionIndex:
    """Bitsets of the words that have a letter at a position, and of those of a length."""

    def __init__(self, words: list[str]):
        self.words = words
        self.letters: dict[tuple[int, str], int] = {}
        self.lengths: dict[int, int] = {}
        for number, word in enumerate(words):
            bit = 1 << number
            self.lengths[len(word)] = self.lengths.get(len(word), 0) | bit
            for place in enumerate(word):
                self.letters[place] = self.letters.get(place, 0) | bit

    def near(self, word: str) -> list[int]:
        """Numbers of the words that differ from ``word`` by exactly one letter."""
        letters, lengths, size = self.letters.get, self.lengths.get, len(word)
        equal, replaced, longer, shorter = (1 << len(self.words)) - 1, 0, 0, 0
        for i, letter in enumerate(word):
            here = letters((i, letter), 0)
            longer = (longer | equal) & letters((i + 1, letter), 0)
            shorter = shorter & letters((i - 1, letter), 0) | equal
            replaced = replaced & here | equal & ~here
            equal &= here
        found = replaced & lengths(size, 0) | (longer | equal) & lengths(size + 1, 0) | shorter & lengths(size - 1, 0)
        numbers = []
        while found:
            numbers.append(found.bit_length() - 1)
            found ^= 1 << numbers[-1]
        return numbers


def words_of(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = MIN_LETTERS) -> DataFrame:
    """(id, word) of every run of Latin letters in the texts, with A-Z in lower case.

    Shorter runs, null texts and other columns are left out.
    """
    pattern = f"[A-Za-zÀ-ÿ]{{{shortest},}}"
    found = documents.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(text_col, F.lit(pattern), F.lit(0))).alias("word"))
    plain = F.octet_length("word") == F.char_length("word")
    lower = F.when(plain, F.lower("word")).otherwise(F.translate("word", ascii_uppercase, ascii_lowercase))
    return found.select("id", lower.alias("word"))


def _meeting_places(word: Column) -> Column:
    """Hashes of the word without each of its stretches, for partners as long or longer, then for shorter ones."""
    places = []
    for missing in (0, 1):
        size = F.char_length(word) - missing
        for i in range(STRETCHES):
            start, end = F.floor(size * i / STRETCHES).cast("int"), F.floor(size * (i + 1) / STRETCHES).cast("int")
            place = F.xxhash64(size, F.lit(i), F.left(word, start), F.right(word, size - end))
            places.append(F.when(size >= MIN_LETTERS, place))
    return F.array_compact(F.array(*places))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of different words (word, n) that are one letter apart, in both directions."""

    def search(block: dict[str, int]) -> pa.RecordBatch:
        words, counts = list(block), list(block.values())
        index = PositionIndex(words)
        pairs = [(word, other) for word in words for other in index.near(word)]
        return pa.RecordBatch.from_arrays(
            [pa.array([word for word, _ in pairs], pa.string()), pa.array([words[other] for _, other in pairs], pa.string()), pa.array([counts[other] for _, other in pairs], pa.int64())],
            ["word", "near", "near_n"],
        )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, letters, last = {}, 0, None
        for batch in batches:
            for place, word, n in zip(*(batch.column(name).to_pylist() for name in ("place", "word", "n"))):
                if place != last and (len(block) >= BLOCK_WORDS or letters >= BLOCK_LETTERS):
                    yield search(block)
                    block, letters = {}, 0
                block[word] = n
                letters, last = letters + len(word), place
        if block:
            yield search(block)

    filed = vocabulary.select(F.explode(_meeting_places(F.col("word"))).alias("place"), "word", "n")
    ordered = filed.repartition("place").sortWithinPartitions("place")
    return ordered.mapInArrow(task, "word string, near string, near_n long").distinct()


def with_roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """Add ``root``, the last word on the way from word to form; steps double from round to round.

    A form is several times as frequent as its word, so ways are short and never return.
    """
    steps = materialize(spark, forms.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = steps.join(further, "root", "left")
        if joined.where("next is not null").isEmpty():
            return forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))
        steps = materialize(spark, joined.select("word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(spark: SparkSession, words: DataFrame) -> DataFrame:
    """Words of at least ``MIN_LETTERS`` letters that occur at least ``MIN_COUNT`` times, with the word each varies.

    ``words`` has one row per occurrence in its column ``word``; null words and
    other columns are ignored.  Columns: word; form, the most frequent word one
    letter apart (of equal ones the first in order of code points), if it is
    ``MIN_RATIO`` times as frequent, else null; root, the form's own last form;
    n, occurrences; n_near, words one letter apart; form_n, the form's n.
    """
    counts = words.where(F.char_length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(spark, counts.where(F.col("n") >= MIN_COUNT), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent = -F.col("best.order") >= MIN_RATIO * F.col("n")
    forms = vocabulary.join(near, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.order")).alias("form_n"),
    )
    rooted = with_roots(spark, materialize(spark, forms, "variants"))
    return rooted.select("word", "form", "root", "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Spelling variants among the words of all texts."""
    return spelling_variants(spark, words_of(documents))
