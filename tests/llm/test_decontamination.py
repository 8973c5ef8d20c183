"""Winnowing against a brute-force search over all ten-word windows."""

from __future__ import annotations

import random
import re

from tradeflow.llm.decontamination import covered, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items):
    out = {}
    for doc_id, text in documents:
        doc, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(10, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(doc) - size + 1):
                if tuple(doc[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        out[doc_id] = (len(doc), len(hit), sorted(found))
    return out


def run(spark, documents, items):
    found = find_contamination(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    return {r.doc_id: (r.words, r.n, r["items"]) for r in found.withColumn("n", covered("spans")).collect()}


def test_equals_brute_force(spark):
    draw = random.Random(3)
    speak = lambda n, pool: " ".join(draw.choice(pool) for _ in range(n))
    pool = ["ab", "Cd", "é", "x1", "zz", "straße"]
    items = [(i, speak(draw.randint(1, 30), pool)) for i in range(12)] + [(50, None), (51, "--"), (52, "Lone wolf")]
    documents = [(i, speak(draw.randint(0, 60), pool)) for i in range(40)]
    documents += [(100 + i, speak(7, ["q", "r"]) + ", " + items[i][1].upper() + "! " + speak(5, ["q"])) for i in range(12)]
    documents += [(200, None), (201, ""), (202, "..."), (203, "a LONE wolf, a lone WOLF"), (204, "x" * 300_000 + " lone wolf")]
    assert run(spark, documents, items) == brute_force(documents, items)


def test_empty_tables_and_repeats(spark):
    assert run(spark, [], [(1, "a b c")]) == {}
    assert run(spark, [(1, "a b c"), (1, "a b c")], []) == {1: (3, 0, [])}
