"""Ids against the tiktoken library, round trips, and edits against encoding the edited text anew."""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tradeflow.llm.byte_pairs import RANKS_FILE, EncodedText, Encoder, byte_pair_report, decode_ids, encode_texts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), RANKS_FILE)
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR is not set")

ENCODER = Encoder(PATH) if os.path.exists(PATH) else None
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LIBRARY = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ENCODER.ranks, special_tokens={}) if ENCODER else None
PARTS = ["a", "he", "ing", " ", "  ", "\n", "\t", "'", "r", "e", "ll", "Don't", "é", "漢", "12", "...", "<|endoftext|>", "\0", "\x1c", "²", "😀", "-" * 9, "\u088F"]
TEXTS = st.one_of(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), st.text(max_size=30))


def ids(text):
    return np.frombuffer(ENCODER.encode(text), "<u4").tolist()


@settings(max_examples=1000, deadline=None)
@given(TEXTS)
def test_equals_library_and_decodes(text):
    assert ids(text) == LIBRARY.encode_ordinary(text)
    assert ENCODER.decode(ENCODER.encode(text)) == text.encode()


@settings(max_examples=500, deadline=None)
@given(TEXTS, st.lists(st.tuples(st.integers(0, 40), st.integers(0, 5), TEXTS), max_size=4), TEXTS)
def test_edited_text_equals_new_encoding(text, edits, more):
    kept = EncodedText(ENCODER, text)
    for start, size, new in edits:
        start = min(start, len(text))
        stop = min(start + size, len(text))
        kept.replace(start, stop, new)
        text = text[:start] + new + text[stop:]
        assert kept.text == text and kept.ids == LIBRARY.encode_ordinary(text)
    kept.append(more)
    assert kept.ids == LIBRARY.encode_ordinary(text + more)


def test_an_edit_in_a_long_piece_stays_near_it():
    text = "thesemanywordswithoutaspace" * 400
    kept = EncodedText(ENCODER, text)
    looked_at = []
    finder, ENCODER.finder = ENCODER.finder, type("Counting", (), {"iter": lambda _, *a: (looked_at.append(m) or m for m in finder.iter(*a))})()
    try:
        kept.replace(5000, 5002, "xy")
    finally:
        ENCODER.finder = finder
    assert kept.ids == LIBRARY.encode_ordinary(text[:5000] + "xy" + text[5002:])
    assert max(end for end, _ in looked_at) < 5000 + 4 * ENCODER.longest


def test_tables(spark, tmp_path):
    texts = [(1, "One two"), (1, "One two"), (2, None), (3, ""), (None, "é  x\n"), (5, "long " * 300_000)]
    table = spark.createDataFrame([(i, t, b"clash") for i, t in texts], "doc_id long, text string, ids binary")
    encoded = encode_texts(table, PATH)
    found = sorted(((r.id or 0, r.data) for r in decode_ids(encoded, PATH).collect()))
    assert found == sorted((i or 0, (t or "").encode()) for i, t in texts)
    assert encode_texts(table.limit(0), PATH).collect() == []
    table.drop("ids").write.parquet(f"{tmp_path}/documents.parquet")
    rows = [tuple(r) for r in byte_pair_report(spark, str(tmp_path)).collect()]
    digest = lambda data: sha256(data).hexdigest()
    expected = []
    for i, t in texts:
        plain = np.array(LIBRARY.encode_ordinary(t or ""), "<u4")
        expected.append((i, len(plain), digest(plain.tobytes()), digest((t or "").encode())))
    assert sorted(rows, key=repr) == sorted(expected, key=repr)
