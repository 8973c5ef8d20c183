"""Removed ranges against a table of all windows, and maximal repeats against all substrings."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tradeflow.llm import repeats
from tradeflow.llm.repeats import _repeats_in_array, finer_keys, maximal_repeats, remove_repeats, stretches, suffix_ranks
from tradeflow.llm.text import bit_table, prefix_sums


def plain_removal(texts, least):
    texts = [(t or "").encode() for t in texts]
    times = Counter(t[i : i + least] for t in texts for i in range(len(t) - least + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - least + 1):
            if times[t[i : i + least]] > 1:
                gone[i : i + least] = b"\1" * least
        yield len(t), sum(gone), bytes(b for b, g in zip(t, gone) if not g)


@settings(max_examples=300, deadline=None)
@given(st.text("ab", min_size=1, max_size=40))
def test_maximal_repeats_equal_all_substrings(text):
    order = sorted(range(len(text)), key=lambda i: text[i:])
    common = [0]
    for a, b in zip(order, order[1:]):
        n = 0
        while max(a, b) + n < len(text) and text[a + n] == text[b + n]:
            n += 1
        common.append(n)
    found = {(n, tuple(sorted(order[a : b + 1]))) for n, a, b in maximal_repeats(common, [ord(text[i - 1]) if i else -1 for i in order])}
    places = {}
    for i in range(len(text)):
        for j in range(i + 1, len(text) + 1):
            places.setdefault(text[i:j], []).append(i)
    expected = set()
    for part, at in places.items():
        left = {text[i - 1] if i else None for i in at}
        right = {text[i + len(part) : i + len(part) + 1] for i in at}
        if len(at) > 1 and len(left) > 1 and len(right) > 1:
            expected.add((len(part), tuple(at)))
    assert found == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=20), min_size=1, max_size=5))
def test_suffix_ranks_equal_sorted_suffixes(pieces):
    suffixes = [piece[i:] for piece in pieces for i in range(len(piece))]
    places = {suffix: i for i, suffix in enumerate(sorted(set(suffixes)), 1)}
    ranks = suffix_ranks(np.frombuffer("".join(pieces).encode(), np.uint8), np.cumsum([len(piece) for piece in pieces]))
    assert ranks.tolist() == [places[suffix] for suffix in suffixes]


def test_memory_follows_the_length_of_a_repeated_pattern():
    text = b"x" * 100_000
    tracemalloc.start()
    _, start, length, _, _ = _repeats_in_array([text], np.array([1]), np.array([len(text) - 399]), 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert start.min() == 0 and (start + length).max() == len(text) and peak < 200_000_000


def test_finer_keys_are_equal_for_equal_passages_and_part_near_copies():
    draw, least = random.Random(4), 400
    words = ["".join(draw.choice("abcdefgh") for _ in range(7)) for _ in range(200)]
    copies = []
    for i in range(300):  # near copies: one text with two words replaced
        copy = words.copy()
        for at in draw.sample(range(len(words)), 2):
            copy[at] = draw.choice(words)
        copies.append(" ".join(copy).encode())
    copies += [b"x" * 900, b"xyz" * 300]
    data, starts = np.frombuffer(b"".join(copies), np.uint8), np.cumsum([0, *map(len, copies)])
    owner, first, count, key, _, _ = stretches(data, starts, least)
    at = np.concatenate([np.arange(a, a + n) for a, n in zip(starts[owner] + first, count)])
    finer = finer_keys(prefix_sums(data), at, np.repeat(key, count), least)
    known, raw = {}, data.tobytes()
    for i, name in zip(at.tolist(), finer.tolist()):
        assert known.setdefault(raw[i : i + least], name) == name
    passages = lambda keys: max(Counter(keys[raw[i : i + least]] for i in {raw[i : i + least]: i for i in at.tolist()}.values()).values())
    coarse = dict(zip((raw[i : i + least] for i in at.tolist()), np.repeat(key, count).tolist()))
    assert passages(known) * 10 < passages(coarse)


def test_bit_table_marks_the_low_bits(spark):
    hashes = [0, 1, -1, 32767, 32768, 65535, 1 << 40, (1 << 20) - 2]
    table = spark.createDataFrame([(h,) for h in hashes], "hash long")
    for bits in (15, 18):
        assert set(np.flatnonzero(bit_table(table, table["hash"], bits))) == {h % (1 << bits) for h in hashes}
        assert not bit_table(table.limit(0), table["hash"], bits).any()


def run(spark, texts, least):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    found = remove_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string, version string").repartition(3), least=least)
    return [(r.n_bytes, sum(b - a for a, b in r.removed), bytes(r.kept)) for r in sorted(found.collect(), key=lambda r: r.id)]


def test_removal_equals_all_windows(spark, monkeypatch):
    draw = random.Random(9)
    noise = lambda n: "".join(draw.choice("abcdé ") for _ in range(n))
    passages = [noise(draw.randint(150, 900)) for _ in range(12)]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(draw.randint(0, 4)):
            passage = draw.choice(passages)
            start = draw.randint(0, len(passage) // 2)
            parts += [noise(draw.randint(0, 300)), passage[start : draw.randint(start, len(passage))]]
        texts.append("".join(parts))
    texts += texts[:10] + [None, "", "x" * 5000, "xyz" * 300, "ab" * 205, passages[0] * 40]
    for least, crowded in ((200, 500_000), (400, 500_000), (300, 1500)):
        monkeypatch.setattr(repeats, "CROWDED_BYTES", crowded)
        assert run(spark, texts, least) == list(plain_removal(texts, least))


def test_empty_table_and_repeated_rows(spark):
    assert run(spark, [], 400) == []
    text = "".join(map(chr, range(97, 117))) * 1 + "".join(str(i) for i in range(300))
    table = spark.createDataFrame([(1, text), (1, text), (None, text + "?"), (1, "other")], "doc_id long, text string")
    assert sorted(bytes(r.kept) for r in remove_repeats(spark, table).collect()) == [b"", b"", b"?", b"other"]


def test_only_crowded_stretches_are_written_again(spark, monkeypatch):
    draw = random.Random(6)
    noise = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    shared, pairs = noise(300), [noise(300) for _ in range(20)]
    texts = [noise(150) + passage + noise(150) for passage in pairs * 2 + [shared] * 60]
    written = []

    def record(spark, table, purpose, write=repeats.materialize):
        table = write(spark, table, purpose)
        if "at" in table.columns:
            written.append({row.id for row in table.select("id").collect()})
        return table

    monkeypatch.setattr(repeats, "materialize", record)
    monkeypatch.setattr(repeats, "CROWDED_BYTES", 5000)
    assert run(spark, texts, 200) == list(plain_removal(texts, 200))
    stretches, pieces, *again = written
    assert stretches == set(range(100)) and pieces & set(range(40))
    assert again and set().union(*again) == set(range(40, 100))
