"""The ingest service: accounts against plain Python, and the command over stops, copies and restarts."""

from __future__ import annotations

import os
import signal
import subprocess
import sys
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import bruteforce as B
from conftest import same_rows
from tradeflow import jobs
from tradeflow.operators.latest import current_trades
from tradeflow.schemas import TOPIC_RECORD_SCHEMA
from tradeflow.sources.topic import Topic
from tradeflow.streaming.service import IngestService

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def expected_accounts(folder):
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for (topic, partition, offset), (reason, *_) in B.topic_outcomes(B.read_rows(f"{folder}/topic_messages.parquet")).items():
        account = counts[topic, partition]
        account[0] += 1
        account[1] = max(account[1], offset)
        account[2 if reason is None else 3] += 1
    return [(*key, *account) for key, account in counts.items()]


@pytest.mark.parametrize("which", ["odd", "mid"])
def test_accounts_equal_plain_rules(spark, tables, which):
    found = jobs.ingest_until_stopped(spark, tables[which])
    assert found.columns == ["topic", "partition", "records", "last_offset", "accepted", "rejected"]
    assert same_rows([tuple(r) for r in found.collect()], expected_accounts(tables[which]))


def _wait_for(condition, seconds=90):
    end = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < end, "the service did not get there in time"
        time.sleep(0.5)


def test_command_stops_and_restarts_without_changing_the_figures(spark, scratch, tables):
    records = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{tables['odd']}/topic_messages.parquet").persist()
    landed, root = f"{scratch}/landed", f"{scratch}/service"
    # Every record lands in two of the three files.
    for part in (0, 1):
        records.where(F.col("offset") % 3 != part).coalesce(1).write.parquet(f"{landed}/{part}")
    accounts = lambda: [name for name in (os.listdir(f"{root}/accounts") if os.path.exists(f"{root}/accounts") else []) if name.endswith(".parquet")]

    def serve():
        command = [sys.executable, "-m", "tradeflow.serve", root, "--topic-path", f"{landed}/*", "--interval", "1"]
        return subprocess.Popen([*command, "--master", "local[2]", "--stop-file", f"{scratch}/stop"], cwd=ROOT, stdout=subprocess.PIPE, text=True)

    first = serve()
    try:
        _wait_for(lambda: len(accounts()) >= 2)
        files = len(accounts())
        time.sleep(3)  # nothing arrives
        assert first.poll() is None
    finally:
        first.send_signal(signal.SIGTERM)
        printed = first.communicate(timeout=60)[0]
    assert first.returncode == 0 and "last_offset" in printed and len(accounts()) == files

    records.where(F.col("offset") % 3 != 2).coalesce(1).write.parquet(f"{landed}/2")
    service = IngestService(spark, Topic(path=f"{landed}/*"), root)
    service.run(lambda: service.rounds >= 2, interval=0)
    assert same_rows([tuple(r) for r in service.accounts().collect()], expected_accounts(tables["odd"]))
    expected = B.ingest_current(B.read_rows(f"{tables['odd']}/topic_messages.parquet"))
    rows = [tuple(r) for r in current_trades(service.store.current()).collect()]
    assert same_rows(rows, [(k, p, ms, s) for k, (p, ms, s) in expected.items()])
