"""Targets against step-by-step sharing, and balance of the cube sample."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tradeflow.llm import source_mixing
from tradeflow.llm.source_mixing import flight, mix_sources, source_targets


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    total, targets = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in targets]
        left = total - sum(targets.values())
        shares = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if shares[s] > 2 * sizes[s]]
        if not over:
            return targets | shares
        targets |= {s: 2.0 * sizes[s] for s in over}


def test_targets_equal_repeated_sharing(spark):
    draw = random.Random(2)
    for n in (1, 2, 7, 23):
        sizes = {f"s{i}": draw.choice([0, 5, 100, 3000]) + i for i in range(n)} | {None: 50}
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in source_targets(table).collect()}
        assert found == pytest.approx(plain_targets(sizes))


def test_flight_keeps_both_totals():
    draw = random.Random(4)
    sizes = [float(draw.choice([1, 7, 7, 300, 5000])) for _ in range(2000)]
    chances = [0.37] * len(sizes)
    left = flight(sizes, chances, draw, 2)
    assert len(left) <= 2
    assert sum(chances) == pytest.approx(740)
    assert sum(s * c for s, c in zip(sizes, chances)) == pytest.approx(0.37 * sum(sizes))


def test_mix_comes_near_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "BLOCK_ROWS", 60)  # several levels on a small table
    draw = random.Random(6)
    rows = [(i, "w " * draw.randint(0, 90), draw.choice(["a", "a", "a", "b", "c", None]), "clash") for i in range(900)]
    rows += [(5000, None, "a", "x"), (5001, "", "empty", "x"), (5002, "one  two", "tiny", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(4)
    first = {(r.id, r.source): r for r in mix_sources(spark, table).collect()}
    again = {(r.id, r.source): r for r in mix_sources(spark, table.repartition(7)).collect()}
    assert first == again and len(first) == len(rows)
    taken, target = defaultdict(int), {}
    for row in first.values():
        assert row.times in (0, 1, 2)
        taken[row.source] += row.size * row.times
        target[row.source] = row.target
    assert target == pytest.approx(plain_targets({s: sum(len((t or "").split()) for _, t, o, _ in rows if o == s) for s in target}))
    assert all(abs(taken[s] - target[s]) <= 1 for s in ("a", "b", "c", None))


def test_empty_table(spark):
    assert mix_sources(spark, spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
