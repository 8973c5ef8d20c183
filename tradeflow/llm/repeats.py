"""Repeated passages: maximal repeats from enhanced suffix arrays over a whole corpus.

A passage counts from ``LEAST_BYTES`` on.  No machine can hold one suffix array
of the corpus, so starts of passages are dealt to many small ones.  The
smallest hash of the grams in a start's first ``LEAST_BYTES`` is its key: equal
passages have equal keys and meet in one array.  Neighbouring starts mostly
share a key; such a stretch travels as one piece of text, once for all its
exact copies, and only if its key occurs elsewhere.  A passage that very many
documents share brings along different text at its ends each time; such
crowded stretches are first cut down to the starts that do repeat, by counts
that combine before their shuffle, and then are copies of each other again.
Their starts also get finer keys, so no suffix array takes in a whole family of
near copies.

Each array sorts its suffixes and scans their common prefixes with a stack,
which closes one interval for each repeated string.  An interval whose members
have different bytes before them can't grow to the left: it is a maximal repeat
and lists all its occurrences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.text import bit_table, materialize, prefix_sums, substring_hashes, text_slices

LEAST_BYTES = 400
GRAM_BYTES = 128
ARRAY_BYTES = 250_000  # of text in one suffix array, on average
COPIED_BYTES = 100_000_000  # of suffixes that one array may copy to sort them
CROWDED_BYTES = 500_000  # of different stretches with one key
SIEVE_BITS = 22
NEAR_STARTS = 64  # at most this many neighbouring starts share a finer key, unless the text repeats itself


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over ``width`` values from each position on, fewer at the end."""
    done, values = 1, values.copy()
    while done < width:
        step = min(done, width - done)
        values[:-step] = pick(values[:-step], values[step:])
        done += step
    return values


def stretches(data: np.ndarray, starts: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Stretches of passage starts with one key: text, first start, starts, key, hash of the text, key found twice within.

    ``starts``: where each text begins in ``data``, and the end.
    """
    gram = min(GRAM_BYTES, least)
    windows = len(data) - least + 1
    if windows <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    sums = prefix_sums(data)
    at = np.arange(len(data) - gram + 1)
    grams = substring_hashes(sums, at, at + gram) | np.uint64(1)
    width = least - gram + 1
    keys = _slide(grams, width, np.minimum)[:windows]
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    keys[owner[:windows] != owner[least - 1 :]] = 0  # the passage would leave its text
    change = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    first, end = change[:-1], change[1:]
    first, end = first[keys[first] > 0], end[keys[first] > 0]
    # A gram that is the smallest of some passage and follows itself as such repeats within a passage.
    most = _slide(np.concatenate([np.zeros(width - 1, np.uint64), keys]), width, np.maximum)[: len(grams)]
    smallest = grams[: len(most)][grams[: len(most)] == most]
    twice = np.isin(keys[first], smallest[1:][smallest[1:] == smallest[:-1]])
    text = substring_hashes(sums, first, end + least - 1)
    return owner[first], first - starts[owner[first]], end - first, keys[first].view(np.int64), text.view(np.int64), twice


def finer_keys(sums: np.ndarray, at: np.ndarray, keys: np.ndarray, least: int) -> np.ndarray:
    """Keys that split the passage starts of one key further; equal passages still have equal ones.

    at, keys: the starts and the gram hash that each has as its key.  The gram's
    first place in a passage is a mark that equal passages share.  Starts whose
    marks are about as far away have most of their passages in common, and the
    hash of that common part is the finer key.
    """
    gram, step = min(GRAM_BYTES, least), min(NEAR_STARTS, least)
    places = np.arange(len(sums) - gram)
    grams = substring_hashes(sums, places, places + gram) | np.uint64(1)
    names, name = np.unique(keys.view(np.uint64), return_inverse=True)
    places = places[np.isin(grams, names)]
    marks = np.sort(np.searchsorted(names, grams[places]) * len(sums) + places)
    mark = marks[np.searchsorted(marks, name * len(sums) + at)] - name * len(sums)
    core = mark - (mark - at) // step * step
    return substring_hashes(sums, core, core + least - step + 1).view(np.int64)


def _common(sums: np.ndarray, one: np.ndarray, two: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``one`` and ``two``, at most ``room``."""
    low, high = np.zeros_like(room), room.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = substring_hashes(sums, one, one + middle) == substring_hashes(sums, two, two + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def suffix_ranks(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each position's place among all suffixes, equal for equal ones; a suffix stops at the end of its piece.

    Prefix doubling: memory follows the text, however long its repeats are.
    """
    room = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(data))
    ranks, width = data.astype(np.int64) + 1, 1
    while True:
        following = np.zeros_like(ranks)  # nothing comes before any byte
        following[:-width] = np.where(room[:-width] > width, ranks[width:], 0)
        pairs = ranks * (max(len(data), 256) + 1) + following
        different, ranks = np.unique(pairs, return_inverse=True)
        ranks, width = ranks + 1, 2 * width
        if len(different) == len(data) or width >= room.max():
            return ranks


def maximal_repeats(common: list[int], before: list[int]) -> list[tuple[int, int, int]]:
    """(length, first, last) of every interval of a suffix array that no byte extends to the left.

    common: each suffix's common prefix with the one before it, 0 to start afresh.
    before: the byte before each suffix, a number of its own where there is none.
    """
    found, stack = [], []  # of open intervals: length, first member, the one byte before all members or None
    for i, length in enumerate([*common[1:], 0]):
        first, left = i, before[i]
        while stack and stack[-1][0] > length:
            size, start, byte = stack.pop()
            byte = byte if byte == left else None
            if byte is None:
                found.append((size, start, i))
            first, left = start, byte
        if stack and stack[-1][0] == length:
            stack[-1][2] = stack[-1][2] if stack[-1][2] == left else None
        elif length:
            stack.append([length, first, left])
    return found


def _repeats_in_array(pieces: list[bytes], copies: np.ndarray, counts: np.ndarray, least: int):
    """(piece, start, length, hash, times) of occurrences, each in the longest maximal repeat that starts there.

    copies: how many exact copies a piece stands for; counts: passage starts in it.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sums = prefix_sums(data)
    sizes = np.array([len(piece) for piece in pieces])
    ends = np.cumsum(sizes)
    piece = np.repeat(np.arange(len(pieces)), counts)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (ends - sizes)[piece] + offset

    # Only starts that share their first bytes, and not all with one byte before them, can begin a maximal repeat.
    head = substring_hashes(sums, at, at + least)
    order = np.argsort(head, kind="stable")
    piece, offset, at, head = piece[order], offset[order], at[order], head[order]
    group = np.flatnonzero(np.concatenate([[True], head[1:] != head[:-1]]))
    before = np.where(offset > 0, data[at - 1], 256 + np.arange(len(at)))
    same = np.minimum.reduceat(before, group) == np.maximum.reduceat(before, group)
    single = np.add.reduceat(copies[piece], group) < 2
    size = np.diff(np.append(group, len(at)))
    kept = np.repeat(~single & (~same | (size == 1) & (before[group] > 255)), size)
    piece, offset, at, head, before = piece[kept], offset[kept], at[kept], head[kept], before[kept]
    if not len(at):
        return piece, offset, at, head, at

    stop = ends[piece]
    if (stop - at - least).sum() <= COPIED_BYTES:
        raw = data.tobytes()
        order = sorted(range(len(at)), key=lambda i: (head[i], raw[at[i] + least : stop[i]]))
    else:
        order = np.lexsort((suffix_ranks(data, ends)[at], head))
    piece, offset, at, head, before, stop = (x[order] for x in (piece, offset, at, head, before, stop))
    room = np.minimum(stop[1:] - at[1:], stop[:-1] - at[:-1])
    equal = head[1:] == head[:-1]
    common = np.zeros(len(at), np.int64)
    common[1:][equal] = _common(sums, at[1:][equal], at[:-1][equal], room[equal])

    total = np.concatenate([[0], np.cumsum(copies[piece])])
    length, times, skip = [0] * len(at), [0] * len(at), list(range(1, len(at) + 1))
    alone = np.flatnonzero(copies[piece] > 1)  # a repeat by its exact copies, up to the end of the piece
    for i, reach, number in zip(alone.tolist(), (stop - at)[alone].tolist(), copies[piece][alone].tolist()):
        length[i], times[i] = reach, number
    for reach, first, last in maximal_repeats(common.tolist(), before.tolist()):
        number, i = int(total[last + 1] - total[first]), first
        while i <= last:  # inner intervals come first and are longer
            if not length[i]:
                length[i], times[i] = reach, number
            i = skip[i]
        skip[first] = last + 1
    length, times = np.array(length), np.array(times)
    found = length > 0
    name = substring_hashes(sums, at[found], (at + length)[found])
    return piece[found], offset[found], length[found], name.view(np.int64), times[found]


def _shared_pieces(cuts: DataFrame) -> DataFrame:
    """Different stretches whose key occurs more than once, each with its number of copies and the place of one."""
    shared = cuts.groupBy("key").agg(F.count("*").alias("n"), F.max("twice").alias("twice")).where("n > 1 or twice").select("key")
    pieces = cuts.join(shared, "key", "left_semi").groupBy("key", "piece")
    pieces = pieces.agg(F.min_by(F.struct("id", "version", "at", "count"), "version").alias("from"), F.count("*").alias("copies"))
    return pieces.select("key", "piece", "copies", "from.*")


def _trimmed(spark: SparkSession, texts: DataFrame, cuts: DataFrame, pieces: DataFrame, least: int) -> DataFrame:
    """Stretches of crowded keys again, cut down to starts whose first bytes occur more than once.

    cuts, pieces: all stretches of these keys, and the different ones.  Each is looked at in one
    place only, however many copies it has; a bit table of fixed size finds the
    places, and grouping drops what it lets through by chance.
    """
    place = F.xxhash64("id", "version")
    sieve = bit_table(pieces, place.bitwiseXOR(F.col("at")), SIEVE_BITS)

    def task(batches):
        for batch in batches:
            places = batch.column("place").to_numpy()
            for first, last, data, starts in text_slices(batch.column("text")):
                owner, at, count, key, piece, _ = stretches(data, starts, least)
                chosen = sieve[(places[first + owner] ^ at) & (len(sieve) - 1)]
                if not chosen.any():
                    continue
                owner, at, count, key, piece = (x[chosen] for x in (owner, at, count, key, piece))
                offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start, sums = np.repeat(starts[owner] + at, count) + offset, prefix_sums(data)
                head = substring_hashes(sums, start, start + least).view(np.int64)
                finer = finer_keys(sums, start, np.repeat(key, count), least)
                members = pa.StructArray.from_arrays([*map(pa.array, (offset, finer, head))], ["offset", "finer", "head"])
                bounds = pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(piece), pa.ListArray.from_arrays(bounds, members)], ["key", "piece", "starts"])

    schema = "key long, piece long, starts array<struct<offset: long, finer: long, head: long>>"
    looked = texts.select("text", place.alias("place")).mapInArrow(task, schema).dropDuplicates(["key", "piece"])
    starts = looked.join(pieces.select("key", "piece", "copies"), ["key", "piece"]).select("key", "piece", "copies", F.inline("starts"))
    starts = materialize(spark, starts, "crowded-starts")
    repeated = starts.groupBy("head").agg(F.sum("copies").alias("times")).where("times > 1").select("head")
    stretch = ["key", "piece", "finer"]
    joined = starts.join(repeated, "head", "left_semi")
    joined = joined.withColumn("run", F.col("offset") - F.row_number().over(Window.partitionBy(stretch).orderBy("offset")))
    heads = F.sort_array(F.collect_list(F.struct("offset", "head")))["head"]
    runs = joined.groupBy(*stretch, "run").agg(F.min("offset").alias("offset"), F.count("*").alias("starts"), F.xxhash64(heads).alias("part"))
    return cuts.join(runs, ["key", "piece"]).select(
        "id", "version", (F.col("at") + F.col("offset")).alias("at"), F.col("starts").alias("count"),
        F.col("finer").alias("key"), F.col("part").alias("piece"), F.lit(True).alias("twice"),
    )


def find_repeats(spark: SparkSession, texts: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """(id, version, spans) of (id, version, text) rows that hold passages found elsewhere too.

    Spans are (start, length, repeat, times) in bytes, one for each place where
    a maximal repeat starts; equal strings have equal ``repeat``.  A repeat
    that runs through several pieces is listed piece by piece, without gaps.
    """
    keys = ["id", "version"]
    kind = texts.schema["id"].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            for first, last, data, starts in text_slices(batch.column("text")):
                owner, *columns = stretches(data, starts, least)
                rows = pa.array(first + owner)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(rows), batch.column("version").take(rows), *map(pa.array, columns[:4]), pa.array(columns[4].astype(bool))],
                    [*keys, "at", "count", "key", "piece", "twice"],
                )

    cuts = texts.mapInArrow(cut, f"id {kind}, version long, at long, count long, key long, piece long, twice boolean")
    cuts = materialize(spark, cuts, "stretches")
    pieces = materialize(spark, _shared_pieces(cuts), "pieces")
    sizes = pieces.groupBy("key").agg(F.sum(F.col("count") + least).alias("size"))
    crowded = materialize(spark, sizes.where(F.col("size") > CROWDED_BYTES).select("key"), "crowded")
    if not crowded.isEmpty():
        # Only these stretches change; all others, most of the text, stay as they are written.
        few = [table.join(crowded, "key", "left_semi") for table in (cuts, pieces)]
        trimmed = materialize(spark, _trimmed(spark, texts, *few, least), "trimmed-stretches")
        finer = materialize(spark, _shared_pieces(trimmed), "trimmed-pieces")
        cuts = cuts.join(crowded, "key", "left_anti").select(trimmed.columns).union(trimmed)
        pieces = pieces.join(crowded, "key", "left_anti").select(finer.columns).union(finer)
    size = pieces.agg(F.sum(F.col("count") + least)).first()[0] or 0
    arrays = int(size // ARRAY_BYTES) + 1

    wanted = pieces.groupBy(*keys).agg(F.collect_list(F.struct("key", "piece", "copies", "at", "count")).alias("pieces"))
    held = _join(texts, wanted, "inner").select("text", "pieces")

    def fetch(batches):
        for batch in batches:
            rows = []
            for text, wanted in zip(batch.column("text"), batch.column("pieces")):
                data = text.as_py().encode()
                for one in wanted.as_py():
                    piece = data[one["at"] : one["at"] + one["count"] + least - 1]
                    rows.append((one["key"] % arrays, one["key"], one["piece"], one["copies"], one["count"], piece))
                    if len(rows) == 2000:
                        yield _rows(rows)
                        rows = []
            yield _rows(rows)

    def _rows(rows):
        kinds = [pa.int64()] * 5 + [pa.binary()]
        columns = list(zip(*rows)) or [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["array", "key", "piece", "copies", "count", "text"])

    def repeats(table: pa.Table) -> pa.Table:
        column = lambda name: table.column(name).to_numpy()
        piece, start, length, name, times = _repeats_in_array(table.column("text").to_pylist(), column("copies"), column("count"), least)
        return pa.table({"key": column("key")[piece], "piece": column("piece")[piece], "start": start, "length": length, "repeat": name, "times": times})

    fetched = held.mapInArrow(fetch, "array long, key long, piece long, copies long, count long, text binary")
    found = fetched.groupBy("array").applyInArrow(repeats, "key long, piece long, start long, length long, repeat long, times long")
    span = F.struct((F.col("at") + F.col("start")).alias("start"), "length", "repeat", "times")
    return cuts.drop("twice", "count").join(found, ["key", "piece"]).groupBy(*keys).agg(F.collect_list(span).alias("spans"))


def _join(texts: DataFrame, other: DataFrame, how: str) -> DataFrame:
    other = other.withColumnsRenamed({"id": "other_id", "version": "other_version"})
    same = texts["id"].eqNullSafe(other["other_id"]) & (texts["version"] == other["other_version"])
    return texts.join(other, same, how).drop("other_id", "other_version")


def remove_repeats(
    spark: SparkSession, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_BYTES
) -> DataFrame:
    """(id, n_bytes, removed, kept) of every row: the byte ranges of repeated passages, and the bytes without them.

    Every copy goes, the first one too.  Null and short texts lose nothing.
    Repeated rows are copies of each other.  Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.select("id", F.xxhash64("text").alias("version"), "text")
    spans = find_repeats(spark, texts, least)
    kind = texts.schema["id"].dataType.simpleString()

    def task(batches):
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                sizes, removed, kept = [], [], []
                for text, spans in zip(part.column("text"), part.column("spans")):
                    data, ranges, rest, done = text.as_py().encode(), [], [], 0
                    for start, end in sorted((s["start"], s["start"] + s["length"]) for s in spans.as_py() or []):
                        if ranges and start <= ranges[-1]["end"]:
                            ranges[-1]["end"] = max(end, ranges[-1]["end"])
                        else:
                            ranges.append({"start": start, "end": end})
                    for one in ranges:
                        rest.append(data[done : one["start"]])
                        done = one["end"]
                    sizes.append(len(data))
                    removed.append(ranges)
                    kept.append(b"".join([*rest, data[done:]]))
                spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                columns = [part.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, spans), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "removed", "kept"])

    schema = f"id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return _join(texts, spans, "left").select("id", "text", "spans").mapInArrow(task, schema)


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the bytes it loses to passages that stand elsewhere too, and a hash of the rest."""
    found = remove_repeats(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda total, one: total + one["end"] - one["start"])
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", lost.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
