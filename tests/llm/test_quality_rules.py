"""Measures against plain Python, and host verdicts on small made-up hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from tradeflow.llm.quality_rules import apply_rules, judge_hosts


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            repeated.update(range(i, i + 5))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_python(spark):
    draw = random.Random(8)
    texts = ["".join(draw.choice(["a ", "b ", "é\t", "\n", "#x ", "|", "a b a b a "]) for _ in range(draw.randint(0, 80))) for _ in range(150)]
    texts += [None, "", " \n ", "😀 x", "a b c d e " * 20_000, "\r\n".join("xyx"), "one two three four five six seven eight nine ten"]
    rows = [(i, t, "h", "clash") for i, t in enumerate(texts)]
    found = apply_rules(spark, spark.createDataFrame(rows, "doc_id long, text string, source string, words string")).collect()
    assert len(found) == len(texts)
    for r in found:
        measures = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert measures == plain_measures(texts[r.id]), texts[r.id]
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_bad_hosts_go_and_small_ones_get_the_benefit_of_the_doubt(spark):
    hosts = {"good": (200, 2), "fair": (150, 30), "other": (300, 10), "bad": (200, 190), "new": (1, 1), None: (50, 1)}
    rows = [(host, 5 if i < failing else 50, 0) for host, (size, failing) in hosts.items() for i in range(size)]
    measured = spark.createDataFrame(rows, "host string, n_words long, n_repeat_words long")
    assert {r.host: r.host_kept for r in judge_hosts(measured).collect()} == {h: h != "bad" for h in hosts}


def test_empty_table_and_repeated_rows(spark):
    make = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert apply_rules(spark, make([])).collect() == []
    text = "one two three four five six seven eight nine ten eleven"
    assert [r.kept for r in apply_rules(spark, make([(1, text, None), (1, text, None), (None, text, "a")])).collect()] == [True] * 3
