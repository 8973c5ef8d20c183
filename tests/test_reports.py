"""Reports over the put log: approximate answers within their bounds, empty inputs."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

import bruteforce as B
from tradeflow import jobs
from tradeflow.operators import reports
from tradeflow.schemas import TRADE_LOG_SCHEMA


@pytest.mark.parametrize("which", ["odd", "mid"])
def test_approx_keys_per_day_within_five_percent(spark, tables, which):
    log = B.read_rows(os.path.join(tables[which], "trade_log.parquet"))
    exact = defaultdict(set)
    for r in log:
        exact[r["trade_date"]].add(r["row_key"])
    estimates = {r["trade_date"]: r["row_keys"] for r in jobs.approx_keys_per_day(spark, tables[which]).collect()}
    assert set(estimates) == set(exact)
    for day, keys in exact.items():
        assert abs(estimates[day] - len(keys)) <= 0.05 * len(keys)


@pytest.mark.parametrize("which", ["odd", "mid"])
def test_approx_price_quantiles_rank_error(spark, tables, which):
    current = B.log_current(B.read_rows(os.path.join(tables[which], "trade_log.parquet")))
    prices = defaultdict(list)
    for row in current.values():
        prices[row["symbol"]].append(row["price"])
    out = {r["symbol"]: r for r in jobs.approx_price_quantiles(spark, tables[which]).collect()}
    assert set(out) == set(prices)
    for symbol, values in prices.items():
        values.sort()
        n = len(values)
        tolerance = max(1, 0.01 * n)
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            target = math.ceil(q * n)
            got = out[symbol][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (symbol, col)
            assert min(abs(r - target) for r in ranks) <= tolerance, (symbol, col, got)


def test_empty_log_reports(spark):
    empty = spark.createDataFrame([], TRADE_LOG_SCHEMA)
    row = reports.volume_undercount(empty).collect()[0]
    assert (row["puts"], row["current_rows"]) == (0, 0)
    assert row["put_size"] is None and row["stored_size"] is None and row["lost_size"] is None
    assert reports.overwrite_audit(empty).count() == 0
    assert reports.symbol_report(empty).count() == 0


def _puts(spark, rows):
    """Current rows (symbol, day of February 2026, price) in trade-log columns; the values are made up."""
    made = [(i, f"{s}_{i}", s, p, i, 1.0, dt.date(2026, 2, day)) for i, (s, day, p) in enumerate(rows)]
    return spark.createDataFrame(made, TRADE_LOG_SCHEMA)


def test_volatility_skips_unusable_closes_and_needs_two_returns(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("A", 2, 9.0), ("A", 2, 1.0), ("A", 3, -1.0), ("A", 4, nan), ("A", 5, inf), ("A", 9, 2.0), ("A", 10, 8.0)]
    rows += [("B", 2, 1.0), ("B", 3, 5.0), ("C", 2, 0.0)]
    found = {r.symbol: (r.days, r.last_close, r.volatility) for r in reports.symbol_volatility(_puts(spark, rows)).collect()}
    assert found == {"A": (3, 8.0, pytest.approx(math.log(2) / math.sqrt(2))), "B": (2, 5.0, None)}


def test_price_gap_compares_venues_of_real_spot_pairs(spark):
    rows = [("X_SPOT_A_B", 2, 1.0), ("X_SPOT_A_B", 2, 3.0), ("Y_SPOT_A_B", 2, float("nan")), ("Z_SPOT_A_B", 2, 1.0)]
    rows += [("X_SPOT_A_B", 3, 1.0), ("X_PERP_A_B", 3, 1.0), ("_SPOT_A_B", 3, 1.0), ("Y_SPOT_A_B_C", 3, 1.0), ("Y_SPOT_A_", 3, 1.0), ("y_spot_A_B", 3, 1.0)]
    found = sorted((r.venue, r.trades, str(r.avg_price), r.low_avg_price, str(r.high_avg_price)) for r in reports.venue_price_gap(_puts(spark, rows)).collect())
    assert found == [("X", 2, "2.0", 1.0, "nan"), ("Y", 1, "nan", 1.0, "nan"), ("Z", 1, "1.0", 1.0, "nan")]
