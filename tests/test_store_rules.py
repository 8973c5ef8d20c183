"""Order of arrival, safe publishing and exact sums on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from tradeflow import jobs
from tradeflow.functions.jsonfields import parse_json_object
from tradeflow.operators.reports import overwrite_audit
from tradeflow.operators.topic import decode_messages, encode_messages
from tradeflow.plans.end_to_end import PipelinePaths, feed_to_store
from tradeflow.schemas import FEED_FRAME_SCHEMA, SUBSCRIPTION_SCHEMA, TOPIC_RECORD_SCHEMA
from tradeflow.sources.catalog import publish_table
from tradeflow.sources.feed import read_feed
from tradeflow.sources.store import TradeStore
from tradeflow.sources.topic import Topic, read_topic, sending_order
from tradeflow.streaming import start_feed_to_topic, start_ingest

ONCE = {"availableNow": True}


def test_later_frame_wins_whatever_the_batches(spark, scratch):
    now = dt.datetime(2024, 9, 20)
    frame = lambda size: json.dumps({"type": "trade", "symbol_id": "X", "time_exchange": "2024-09-20T12:00:00Z", "price": 1.0, "size": size})
    subscriptions = spark.createDataFrame([(1, "data_type", "trade", True, now), (2, "symbol_id", "X", True, now)], SUBSCRIPTION_SCHEMA)
    topic, store = Topic(path=f"{scratch}/topic"), TradeStore(spark, f"{scratch}/store")
    for seq in (5, 4, 5, 1):  # one file and one run of both streams each
        spark.createDataFrame([(seq, now, frame(float(seq)))], FEED_FRAME_SCHEMA).write.mode("append").parquet(f"{scratch}/frames")
        frames = read_feed(spark, f"{scratch}/frames", streaming=True)
        start_feed_to_topic(
            frames, subscriptions, topic, f"{scratch}/r1", f"{scratch}/c1", trigger=ONCE, published_index=f"{scratch}/published"
        ).awaitTermination()
        records = read_topic(spark, topic, streaming=True)
        start_ingest(records, store, f"{scratch}/r2", f"{scratch}/c2", ONCE, by_offset=True).awaitTermination()
        assert [r["size"] for r in store.current().collect()] == [5.0]
    assert read_topic(spark, topic).count() == 3


def test_later_frame_wins_across_batch_runs(spark, scratch):
    now = dt.datetime(2024, 9, 20)
    frame = lambda size: json.dumps({"type": "trade", "symbol_id": "X", "time_exchange": "2024-09-20T12:00:00Z", "price": 1.0, "size": size})
    subscriptions = spark.createDataFrame([(1, "data_type", "trade", True, now), (2, "symbol_id", "X", True, now)], SUBSCRIPTION_SCHEMA)
    for seq in (5, 4):
        frames = spark.createDataFrame([(seq, now, frame(float(seq)))], FEED_FRAME_SCHEMA)
        assert [r["size"] for r in feed_to_store(spark, frames, subscriptions, PipelinePaths.under(scratch)).collect()] == [5.0]


def test_messages_of_a_row_key_are_sent_by_one_task_in_order(spark):
    trades = spark.range(300).selectExpr("299 - id AS seq", "concat('A', id % 7) AS assetId", "1.0D AS price", "'t' AS timestamp", "1.0D AS size")
    sent = sending_order(encode_messages(trades.repartition(6))).withColumn("task", F.spark_partition_id()).collect()
    seen = {}
    for row in sent:
        task, seq = seen.get(row.row_key, (row.task, -1))
        assert task == row.task and seq < row.seq
        seen[row.row_key] = row.task, row.seq
    assert len(sent) == 300 and len(seen) == 7 and {bytes(r.key) for r in sent} == {b"market-trades"}


def test_numbers_used_as_text_stay_as_written(spark):
    values = [
        ('{"x":{"assetId":7},"assetId":7.0,"note":"\\"assetId\\":7","price":1,"timestamp":-0.10,"size":1}', "7.0", "-0.10"),
        (r'{"asset\u0049d":1e2,"price":1,"timestamp":12345678901234567890123,"size":1,"l":["a 5\\",6]}', "1e2", "12345678901234567890123"),
        ('{"note":"' + r"\" 1" * 50_000 + '","assetId":1.50E+3 ,"price":1,"timestamp": 2,"size":1}', "1.50E+3", "2"),
    ]
    rows = [(None, value.encode(), "t", 0, i, dt.datetime(2026, 2, 2), 1) for i, (value, *_) in enumerate(values)]
    found = decode_messages(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)).orderBy("offset").collect()
    assert [(r.assetId, r.timestamp) for r in found] == [(asset, time) for _, asset, time in values]


def test_report_reads_only_the_columns_it_needs(spark, tables, capsys):
    jobs.trade_report(spark, tables["small"]).explain()
    assert "ReadSchema: struct<seq:bigint,row_key:string,price:double,size:double>" in capsys.readouterr().out


@pytest.mark.parametrize("winner", [1e17, float("nan"), float("inf")])
def test_overwritten_size_does_not_depend_on_the_winner(spark, winner):
    rows = [("k", 1, 1.0, 0.25), ("k", 2, 1.0, 0.25), ("k", 2, 1.0, 0.25), ("k", 3, 1.0, winner), ("single", 4, 1.0, 1.0)]
    found = overwrite_audit(spark.createDataFrame(rows, "row_key string, seq long, price double, size double")).collect()
    assert [(r.row_key, r.puts, r.overwritten_size) for r in found] == [("k", 3, 0.5)]


def test_audit_of_copies_nulls_and_keys_with_many_puts(spark):
    rows = [("two", 1, 5.0, None), ("two", 2, -0.0, None), ("copies", 3, 1.0, 2.0), ("copies", 3, 1.0, 2.0)]
    rows += [(None, 4, 1.0, 1.0), (None, 5, 1.0, 1.0), ("nulls", 6, 1.0, 0.5), ("nulls", 7, None, None), ("nulls", 6, 1.0, 0.5)]
    rows += [("many", seq, float(seq), 0.5) for seq in range(100, 600)] * 2 + [("same seq", 6, 1.0, 4.0), ("same seq", 1, 1.0, 8.0)]
    found = overwrite_audit(spark.createDataFrame(rows, "row_key string, seq long, price double, size double")).collect()
    assert sorted(map(tuple, found)) == [
        ("many", 500, 599, 599.0, 0.5, 249.5),
        ("nulls", 2, 7, None, None, 0.5),
        ("same seq", 2, 6, 1.0, 4.0, 8.0),
        ("two", 2, 2, 0.0, None, None),
    ]
    assert not any(str(r.winning_price) == "-0.0" for r in found)


def test_audit_collapses_copies_only_of_overwritten_puts(spark, capsys):
    overwrite_audit(spark.createDataFrame([("k", 1, 1.0, 1.0)], "row_key string, seq long, price double, size double")).explain()
    above, _, below = capsys.readouterr().out.partition("ShuffledHashJoin")
    exchanges = lambda plan: re.findall(r"hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan))
    assert exchanges(below) == ["row_key", "row_key"] and "row_key, seq" in exchanges(above)


def test_only_one_whole_json_object_is_accepted(spark):
    good = ['{"a":1}', ' {"a":{"b":[1,2]}}\n', "{}"]
    bad = ['{"a":1}}', '{"a":1} {"b":2}', '{"a":1} junk }', '{"a":1},{"b":2}', "[{}]", "1", "", None, '{"a":1', '{"a":1}],{"b":2}']
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string")
    found = [r[0] for r in rows.select(parse_json_object(F.col("text")).isNotNull()).collect()]
    assert found == [True] * len(good) + [False] * len(bad)


def test_publishing_over_a_managed_table_keeps_its_data(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS kept_data")
    spark.range(3).write.mode("overwrite").saveAsTable("kept_data.prices")
    store = TradeStore(spark, scratch).ensure()
    try:
        with pytest.raises(ValueError, match="managed"):
            publish_table(spark, store.log_path, "kept_data", "prices")
        assert spark.table("kept_data.prices").count() == 3
    finally:
        spark.sql("USE default")
