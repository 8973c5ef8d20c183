"""Personal data in documents: fixed patterns and a skip-chain random field.

Patterns with checks find e-mail addresses, IP addresses, card and phone
numbers in their usual spelling.  A conditional random field then labels the
words with digits or an @ that the patterns left over.  Its factors are the
word's shape, its neighbours, and links between distant words that have the same
letters and digits, end in the same digits or share a part of an address.  Groups
of digits side by side count as one number.  So a number that is spelled fully once is also found where
the document repeats it in part or in another form.  Loopy message passing
settles the labels of a document together; only confident ones are reported.

The factors are trained one by one from how often the pattern labels occur
together in all documents, in tables of fixed size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # the last label: nothing personal
SHAPES = 4096
LINKED_CHARS = 6  # letters and digits that words share to be linked, at least
CONFIDENCE = 0.95
ROUNDS = 12

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
WORD = re.compile(r"\S+")
DIGIT_GROUP = re.compile(r"[0-9().+-]+[,;:!?]?")
NUMBER_DIGITS = 19  # in groups of digits that make one number, at most

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    """The checksum of card numbers: every second digit from the right counts twice, as the sum of its digits."""
    values = [int(digit) for digit in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by start, then kind; leftmost and not overlapping within a kind."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            found.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    if TELLING.search(text):
        # No part over 255 has more than three digits after its zeros.
        small = lambda part: len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256
        found += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if all(map(small, m.groups()))]
        for m in CARD.finditer(text):
            if m.end() - m.start() < 40 and 14 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def link_keys(word: str) -> set[str]:
    """What a word has in common with those it is linked to: letters and digits, last digits, parts of an address."""
    parts = ["".join(filter(str.isalnum, part)).lower() for part in (word, *(word.split("@") if "@" in word else ()))]
    keys = {part for part in parts if len(part) >= LINKED_CHARS}
    return keys | {part[-LINKED_CHARS:] for part in keys if part[-LINKED_CHARS:].isdigit()}


class Words:
    """The telling words of a text with their shapes, pattern labels, and links to others."""

    def __init__(self, text: str, spans: list[Span]):
        self.bounds, self.shapes, labels = [], [], []
        near, far, last_seen, before, at = [], [], {}, -1, 0
        numbers: list[tuple[list[int], str]] = []  # words that make one number, or one other word
        grouped = False
        for place, m in enumerate(WORD.finditer(text)):
            if not TELLING.search(m[0]):
                continue
            start, end = m.span()
            while at < len(spans) and spans[at][2] <= start:
                at += 1
            cover = next((span for span in spans[at : at + LABELS] if span[0] < end and span[2] > start), None)
            here = len(labels)
            labels.append(cover[1] if cover else LABELS - 1)
            self.bounds.append((start, end))
            shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]", "9", m[0][:64]))
            self.shapes.append(xxh32_intdigest(shape.encode("utf-8", "replace")) % SHAPES)
            if before == place - 1 and here:
                near.append((here - 1, here))
            group = DIGIT_GROUP.fullmatch(m[0]) is not None
            joins = group and grouped and before == place - 1
            if joins and sum(map(str.isdigit, numbers[-1][1] + m[0])) <= NUMBER_DIGITS:
                numbers[-1] = ([*numbers[-1][0], here], numbers[-1][1] + m[0])
            else:
                numbers.append(([here], m[0]))
            before, grouped = place, group
        for members, word in numbers:
            keys = link_keys(word)
            far += [(other, here) for other in sorted({last_seen[key] for key in keys if key in last_seen}) for here in members]
            last_seen.update(dict.fromkeys(keys, members[-1]))
        self.labels = np.array(labels, np.int64)
        self.near, self.far = (np.array(links, np.int64).reshape(-1, 2) for links in (near, far))


def _table(counts: np.ndarray) -> np.ndarray:
    """How much likelier two labels are together than apart, as a symmetric logarithm."""
    counts = counts + counts.T + 0.1
    share = counts.sum(axis=0) / counts.sum()
    return np.log(counts / counts.sum()) - np.log(share[:, None] * share[None, :])


class Field:
    """Log factors of the random field, from label counts by shape, by neighbours and by links."""

    def __init__(self, shapes: np.ndarray, near: np.ndarray, far: np.ndarray):
        prior = (shapes.sum(axis=0) + 0.1) / (shapes.sum() + 0.1 * LABELS)
        self.shapes = np.log((shapes + 2 * prior) / (shapes.sum(axis=1, keepdims=True) + 2))
        self.near, self.far = _table(near), _table(far)

    def chances(self, words: Words) -> np.ndarray:
        """Each word's chance of each label, after passing messages along all links for some rounds."""
        own = self.shapes[words.shapes]
        known = words.labels < LABELS - 1
        own = np.where(known[:, None], np.where(np.arange(LABELS) == words.labels[:, None], 0.0, -50.0), own)
        links = np.concatenate([words.near, words.far])
        if len(links):
            factors = np.concatenate([np.repeat(self.near[None], len(words.near), 0), np.repeat(self.far[None], len(words.far), 0)])
            source, target = np.concatenate([links, links[:, ::-1]]).T
            factors = np.concatenate([factors, factors])
            back = np.roll(np.arange(len(source)), len(links))
            messages = np.zeros((len(source), LABELS))
            for _ in range(ROUNDS):
                belief = own.copy()
                np.add.at(belief, target, messages)
                sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + factors, axis=1)
                messages = 0.5 * messages + 0.5 * (sent - sent.max(axis=1, keepdims=True))
            own = own.copy()
            np.add.at(own, target, messages)
        return np.exp(own - np.logaddexp.reduce(own, axis=1)[:, None])

    def more_spans(self, text: str, spans: list[Span]) -> list[Span]:
        """Spans of words that the patterns left over; neighbours with one label are one span."""
        if not TELLING.search(text):
            return []
        words = Words(text, spans)
        if (words.labels < LABELS - 1).all():
            return []
        chances = self.chances(words)
        labels = np.where(chances.max(axis=1) >= CONFIDENCE, chances.argmax(axis=1), LABELS - 1)
        joined, found = {b for _, b in words.near.tolist()}, []
        for i in np.flatnonzero((labels < LABELS - 1) & (words.labels == LABELS - 1)).tolist():
            start, end = words.bounds[i]
            while end > start and not text[end - 1].isalnum():
                end -= 1
            if found and i in joined and found[-1][3] == i - 1 and found[-1][1] == labels[i]:
                start = found.pop()[0]
            found.append((start, int(labels[i]), end, i))
        return [span[:3] for span in found]


def train_field(documents: DataFrame, text_col: str = "text") -> Field:
    """Count the pattern labels of all documents; an empty table gives a field that finds nothing more."""

    def task(batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((SHAPES + 2 * LABELS, LABELS), np.int64)
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                if TELLING.search(text):
                    words = Words(text, pattern_spans(text))
                    np.add.at(counts, (words.shapes, words.labels), 1)
                    # A repeat that the patterns left over says nothing against its link.
                    known = words.labels[words.far] < LABELS - 1
                    far = words.far[known[:, 0] == known[:, 1]]
                    for first, links in ((SHAPES, words.near), (SHAPES + LABELS, far)):
                        one, two = words.labels[links].T
                        np.add.at(counts, (first + one, two), 1)
        rows, labels = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(labels), pa.array(counts[rows, labels])], ["row", "label", "times"])

    counted = documents.select(text_col).mapInArrow(task, "row long, label long, times long")
    counts = np.zeros((SHAPES + 2 * LABELS, LABELS))
    for row in counted.groupBy("row", "label").agg(F.sum("times").alias("times")).collect():  # at most one row per cell
        counts[row.row, row.label] = row.times
    return Field(counts[:SHAPES], counts[SHAPES : SHAPES + LABELS], counts[SHAPES + LABELS :])


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, more) of every row: arrays of (kind, start, end) in code points, end exclusive.

    ``base`` has the patterns' spans and ``more`` what the field adds.  Null
    and empty texts have none.  Repeated rows stay; other columns are ignored.
    """
    field = train_field(documents, text_col)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def task(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, more = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                base.append(pattern_spans(text))
                more.append(field.more_spans(text, base[-1]))
            named = lambda rows: pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in row] for row in rows], pa.list_(kind))
            yield pa.RecordBatch.from_arrays([batch.column("id"), named(base), named(more)], ["id", "base", "more"])

    spans = "array<struct<kind: string, start: long, end: long>>"
    return texts.mapInArrow(task, f"id {texts.schema['id'].dataType.simpleString()}, base {spans}, more {spans}")


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its number of spans by kind and the places of all personal data in it."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    order = F.array(*map(F.lit, KINDS))
    ordered = lambda spans: F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["kind"], s["end"])))
    joined = lambda spans: F.array_join(F.transform(ordered(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number_of = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    every = F.concat("base", "more")
    return found.select(
        F.col("id").alias("doc_id"),
        *map(number_of, KINDS),
        F.sha2(joined("base"), 256).alias("base_sha256"),
        joined(every).alias("spans"),
        F.size("more").cast("long").alias("n_more"),
    )
