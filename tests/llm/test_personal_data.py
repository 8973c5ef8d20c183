"""Patterns against their plain regular expressions, and what the random field adds.

All addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tradeflow.llm.personal_data import Words, find_personal_data, luhn, pattern_spans


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"\D", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    return sorted(found + [(m.start(), 3, m.end()) for m in phones if 10 <= len(re.sub(r"\D", "", m[0])) <= 15])


PARTS = ["a", "b-c", "@", ".", "x.org", "7", "192.168.0.1", "256", "4111111111111111", "4111 1111-1111 1111", "+1 (743) 555-0199", "+", " ", "_", "é", "٣"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_patterns_equal_regular_expressions(text):
    assert pattern_spans(text) == plain_spans(text)


def test_luhn():
    assert luhn("4111111111111111") and luhn("378282246310005") and not luhn("4111111111111112")


def test_field_finds_repeats_in_other_forms_and_leaves_clean_texts_alone(spark):
    rows = [(i, f"Call +1 (743) 555-{1000 + i} now or +1 (212) 555-{3000 + i} in {1990 + i % 30} for 12.50 or 300 units") for i in range(300)]
    rows += [(900, "Call +1 (743) 555-0199 today. Again, that is (743) 555-0199 after 1999 and 12.50 more."), (901, "In 1999 there were 300 units at 12.50 each")]
    rows += [(902, None), (903, ""), (904, "7" * 300_000 + "@"), (904, "x" * 300_000 + " @ 1")]
    table = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, base string")
    found = [(r.id, r.base, r.more) for r in find_personal_data(table).collect()]
    assert len(found) == len(rows)
    more = {i: [tuple(s) for s in spans] for i, _, spans in found if spans}
    text = dict(rows)[900]
    assert {i: [(k, text[s:e]) for k, s, e in spans] for i, spans in more.items()} == {900: [("phone", "(743) 555-0199")]}
    assert find_personal_data(table.limit(0)).collect() == []


def test_field_labels_texts_without_a_pattern(spark):
    rows = [(i, f"Call +1 (743) 555-{1000 + i} now, {i % 30} units at 12.50") for i in range(300)]
    rows += [(900, "Call (743) 555-0199 now"), (901, "There were 17 units at 12.50 each")]
    found = {r.id: r.more for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(span) for span in found[900]] == [("phone", 5, 19)] and found[901] == []


def test_words_in_other_forms_are_linked():
    links = lambda text: Words(text, []).far.tolist()
    assert links("+1-743-555-0199 or 743-555-0199") == [[0, 1]]
    assert links("+1-743-555-0199 or 743 555 0199 today") == [[0, 1], [0, 2], [0, 3]]
    assert links("sample77@mail.example or sample77 there") == [[0, 1]]
    assert links("743-555-0199 or 743-555-0188") == []
