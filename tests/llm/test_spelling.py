"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tradeflow.llm.spelling import PositionIndex, document_spelling_variants, spelling_variants, words_of


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def plain_variants(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((-words[v], v) for v in words if one_apart(w, v)) for w in words}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 5 * words[w] else None for w in words}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abÿ", max_size=6), unique=True, max_size=60))
def test_index_finds_every_word_one_letter_apart(words):
    index = PositionIndex(words)
    for word in words:
        assert {words[i] for i in index.near(word)} == {other for other in words if one_apart(word, other)}


def made_up_words(draw):
    counts = Counter()
    for _ in range(150):
        word = "".join(draw.choice("abcé") for _ in range(draw.randint(6, 13)))
        counts[word] += draw.choice([5, 30, 130, 700])
        for _ in range(4):
            i, n = draw.randrange(len(word)), draw.choice([1, 5, 26, 131])
            counts[word[:i] + draw.choice(["", "x", word[i] + "y"]) + word[i + 1 :]] += n
    return counts


def test_variants_equal_all_pairs(spark):
    counts = made_up_words(random.Random(4))
    counts |= {"share" + a + b: 5 for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"}
    counts |= {"q" * 4000: 5, "q" * 4001: 25, "tiesaa": 5, "tiesab": 25, "tiesac": 25}
    counts |= {"planets": 5**5, "planetsx": 5**4, "planetsxy": 5**3, "planetsxyz": 25, "planetsxyzx": 5}
    rows = spark.createDataFrame(list(counts.items()), "word string, copies int")
    words = rows.selectExpr("word", "explode(sequence(1, copies)) AS n").repartition(6)
    found = {tuple(r) for r in spelling_variants(spark, words).collect()}
    assert found == plain_variants(counts)
    assert any(f and r != f for _, f, r, *_ in found)


def test_words_of_texts_and_odd_rows(spark):
    make = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, word string")
    texts = [(1, "Kitchen-Äpfelß kitchen1 short", "clash"), (1, None, None), (None, "KITCHEN", "n"), (2, "", None)]
    assert sorted(r.word for r in words_of(make(texts)).collect()) == ["kitchen", "kitchen", "kitchen", "Äpfelß"]
    assert document_spelling_variants(spark, make(texts[:0])).collect() == []
    found = document_spelling_variants(spark, make(texts + [(7, "kitchen " * 100_000 + "kichen " * 5, "")])).collect()
    assert {tuple(r) for r in found} == {("kitchen", None, "kitchen", 100_003, 1, None), ("kichen", "kitchen", "kitchen", 5, 1, 100_003)}
