"""Jobs over the put log against their reference SQL run in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from conftest import same_rows
from tradeflow import jobs

TABLES = ["feed_frames", "subscriptions", "topic_messages", "trade_log", "trade_cells", "put_arrivals"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("which", ["small", "odd", "mid"])
@pytest.mark.parametrize("name", sorted(jobs.REFERENCE_SQL))
def test_job_matches_reference_sql(spark, tables, which, name):
    folder = tables[which]
    expected = duckdb_rows(folder, jobs.REFERENCE_SQL[name])
    actual = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert same_rows(actual, expected)
