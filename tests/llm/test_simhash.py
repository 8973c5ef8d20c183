"""SimHash groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random
from collections import Counter

from xxhash import xxh64_intdigest

from tradeflow.llm import simhash as simhash_module
from tradeflow.llm.components import connected_components
from tradeflow.llm.simhash import anchors, near_duplicates, simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), seed=42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_fingerprints_within_distance_share_an_anchor():
    draw = random.Random(1)
    for _ in range(3000):
        one = draw.getrandbits(64) - (1 << 63)
        two = one
        for bit in draw.sample(range(63), draw.randint(0, 2)):
            two ^= 1 << bit
        assert len(anchors(one, 0)) == 1 and anchors(one, 0)[0] in anchors(two, 2)


def test_fingerprints_meet_halfway_at_few_anchors():
    draw = random.Random(2)
    places, changes = [], [-(1 << 63), *(1 << bit for bit in range(63))]
    for _ in range(3000):
        one = draw.getrandbits(64) - (1 << 63)
        two = one ^ sum(draw.sample(changes, 2))
        assert set(anchors(one, 1)) & set(anchors(two, 1))
        places.append(len(set(anchors(one, 1))))
    assert sum(places) < 16 * len(places)


def test_all_bits_count_for_the_anchor():
    assert len({int(anchors(number << 46, 0)[0]) for number in range(0, 1 << 17, 64)}) > 50


def test_groups_of_given_fingerprints(spark, monkeypatch):
    draw = random.Random(3)
    prints = {}
    for i in range(400):
        near = prints[draw.choice([*prints])] if i % 4 else draw.getrandbits(64)
        for bit in draw.sample([0, 22, 23, 45, 46, 62, 63, *range(64)], draw.randint(1, 3)):
            near ^= 1 << bit
        prints[i] = near
    nameless = {0b11 << 50: None, 0: 1000, 0b1111 << 50: 1001}  # only a row without an id lies between the other two
    rows = [*prints.items(), *((i, value) for value, i in nameless.items()), (7, prints[8])]
    table = spark.createDataFrame([(i, value - (value >> 63 << 64)) for i, value in rows], "id long, fingerprint long")
    monkeypatch.setattr(simhash_module, "fingerprints", lambda documents, *_: documents)
    for most in (1, 2, 3):
        least = {}
        for i, value in rows:
            least[value] = min((x for x in (i, least.get(value)) if x is not None), default=None)
        known = {value: i for value, i in least.items() if i is not None}
        links = [(known[a], known[b]) for a in known for b in known if a < b and (a ^ b).bit_count() <= most]
        expected = groups(links, known.values())
        found = near_duplicates(spark, table, "id", max_bits=most).collect()
        assert Counter((r.id, r.fingerprint % (1 << 64), r.component) for r in found) == Counter(
            (i, value, expected.get(least[value])) for i, value in rows
        )


def test_groups_equal_brute_force(spark):
    draw = random.Random(5)
    texts = {}
    for i in range(300):
        if i % 3 and i > 3:
            words = (texts[i - draw.randint(1, 3)] or "x").split(" ")
            words[draw.randrange(len(words))] = draw.choice(["A", "b", "É"])
            texts[i] = " ".join(words)
        else:
            texts[i] = " ".join(str(draw.random()) for _ in range(draw.randint(1, 400)))
    texts |= {900: None, 901: "", 902: " \n", 903: "One", 904: "one", 905: "w " * 200_000, 906: " ".join(map(str, range(70_000)))}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert all(int.from_bytes(simhash(t), "big") == prints[i] for i, t in texts.items())
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    found = near_duplicates(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component) for r in found.collect()}
    expected = groups(links, prints)
    assert found == {i: (prints[i], expected[i]) for i in prints}
    assert len(set(expected.values())) < len(prints) - 20


def test_empty_table_and_repeated_rows(spark):
    make = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    assert near_duplicates(spark, make([])).collect() == []
    found = near_duplicates(spark, make([(4, "a b", "x"), (4, "a b", "y"), (2, "a b", None), (None, "a b", None)])).collect()
    assert sorted((r.doc_id or 0, r.component) for r in found) == [(0, 2), (2, 2), (4, 2), (4, 2)]


def test_components_of_a_long_path_and_a_hub(spark):
    links = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(501, 600)] + [(7, 7), (None, 3)]
    found = connected_components(spark, spark.createDataFrame(links, "node long, other long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(61)} | {i: 500 for i in range(500, 600)}
