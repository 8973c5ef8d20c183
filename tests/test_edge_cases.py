"""Small hand-built inputs that pin each validation and overwrite rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradeflow.functions.cellbytes import cell_to_double, cell_to_long, double_to_cell, long_to_cell
from tradeflow.functions.instants import instant_millis, utc_date
from tradeflow.operators import feed as feed_ops
from tradeflow.operators import topic as topic_ops
from tradeflow.operators.cells import export_cells, import_cells
from tradeflow.operators.latest import current_trades, latest_per_key
from tradeflow.operators.reports import report_figures
from tradeflow.plans.end_to_end import PipelinePaths, feed_to_store
from tradeflow.schemas import CELL_SCHEMA, FEED_FRAME_SCHEMA, SUBSCRIPTION_SCHEMA, TOPIC_RECORD_SCHEMA
from tradeflow.sources.store import TradeStore
from tradeflow.plans.ingest import ingest_records

# Made-up feed frames, one per rule; seq 12 is deliberately truncated.
EDGE_FRAMES = [
    (0, '{"symbol_id":"X_BTC","time_exchange":"2024-09-20T12:00:00.1234567Z","price":100.0,"size":0.5}'),
    (1, '{"symbol_id":"X_BTC","time_exchange":"2024-09-20T12:00:00.1234567Z","price":110.0,"size":0.25}'),
    (2, '{"symbol_id":"X_BTC","time_exchange":"2024-09-20T12:00:00.1239999Z","price":120,"size":1}'),
    (3, '{"symbol_id":"X_BTC","time_exchange":"2024-09-20T12:00:01Z","price":"130","size":"2"}'),
    (4, '{"symbol_id":"X_BTC","time_exchange":"2024-09-20T12:00:01.000Z","price":140.0,"size":0.125,"extra":1}'),
    (5, '{"symbol_id":"X_ETH","time_exchange":"2024-09-19T23:59:59Z","price":-20.0,"size":0.0}'),
    (6, '{"type":"error","message":"no trade here"}'),
    (7, '{"symbol_id":"X_BTC","time_exchange":"2024-09-20T12:00:00.1234567Z","price":999.0}'),
    (8, '{"symbol_id":"X_BTC","time_exchange":"2024-09-20T12:00:02Z","price":null,"size":1.0}'),
    (9, '{"symbol_id":"X_BTC","time_exchange":"2024-09-20T12:00:03Z","price":"abc","size":1.0}'),
    (10, '{"symbol_id":7,"time_exchange":"2024-09-20T12:00:04Z","price":1.0,"size":1.0}'),
    (11, '{"symbol_id":"X_BTC","time_exchange":"2024-09-20T12:00:05Z","price":"NaN","size":1.0}'),
    (12, '{"symbol_id":"X_BTC","price":1'),
    (13, '{"symbol_id":"X_BTC","time_exchange":"2024-09-20T12:00:06","price":1.0,"size":1.0}'),
]

EXPECTED_FEED_REASONS = {
    7: "bad_field",
    8: "bad_field",
    9: "bad_field",
    11: "non_finite",
    12: "malformed_json",
}


def _frames(spark, rows):
    t0 = dt.datetime(2024, 9, 20, 12, 0, 0)
    data = [(seq, t0 + dt.timedelta(seconds=seq), text) for seq, text in rows]
    return spark.createDataFrame(data, FEED_FRAME_SCHEMA)


def _trade_frames(spark):
    """The edge frames with a trade type added, so every object is in scope."""
    rows = []
    for seq, text in EDGE_FRAMES:
        if text.startswith('{"symbol_id"'):
            text = '{"type":"trade",' + text[1:]
        rows.append((seq, text))
    return _frames(spark, rows)


def _subscriptions(spark, types=("trade",), symbols=("X_BTC", "X_ETH")):
    now = dt.datetime(2024, 9, 1)
    rows = [(i, "data_type", t, True, now) for i, t in enumerate(types)]
    rows += [(100 + i, "symbol_id", s, True, now) for i, s in enumerate(symbols)]
    rows.append((999, "symbol_id", "X_OFF", False, now))
    return spark.createDataFrame(rows, SUBSCRIPTION_SCHEMA)


def test_feed_reasons_first_match_wins(spark):
    classified = feed_ops.classify_frames(_trade_frames(spark), _subscriptions(spark))
    rejects = {r["seq"]: r["reason"] for r in feed_ops.feed_rejects(classified).collect()}
    # seq 6 has type "error" (not subscribed) and seq 10 a numeric symbol: out of scope
    assert rejects == EXPECTED_FEED_REASONS
    published = sorted(r["seq"] for r in feed_ops.published_trades(classified).collect())
    assert published == [0, 1, 2, 3, 4, 5, 13]


def test_feed_to_store_edge_feed(spark, scratch):
    paths = PipelinePaths.under(scratch)
    current = feed_to_store(spark, _trade_frames(spark), _subscriptions(spark), paths)
    rows = {r["assetId"]: (r["price"], r["timestamp"], r["size"]) for r in current_trades(current).collect()}
    assert rows == {
        "X_BTC_2024-09-20T12:00:00.1234567Z": (110.0, 1726833600123, 0.25),
        "X_BTC_2024-09-20T12:00:00.1239999Z": (120.0, 1726833600123, 1.0),
        "X_BTC_2024-09-20T12:00:01Z": (130.0, 1726833601000, 2.0),
        "X_BTC_2024-09-20T12:00:01.000Z": (140.0, 1726833601000, 0.125),
        "X_ETH_2024-09-19T23:59:59Z": (-20.0, 1726790399000, 0.0),
    }
    figures = report_figures(current).collect()[0]
    assert figures["avg_price"] == pytest.approx(96.0)
    assert figures["total_size"] == pytest.approx(3.375)
    ingest_rejects = spark.read.parquet(paths.ingest_rejects).collect()
    assert [(r["offset"], r["reason"]) for r in ingest_rejects] == [(13, "bad_timestamp")]


def test_normalize_keeps_non_finite_and_ignores_scope(spark):
    rows = {r["seq"]: r for r in feed_ops.normalize_trades(_frames(spark, EDGE_FRAMES)).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5, 11, 13]
    assert rows[11]["price"] != rows[11]["price"]  # NaN kept here
    assert rows[3]["price"] == 130.0 and rows[3]["size"] == 2.0


def test_frame_classes(spark):
    frames = _frames(spark, EDGE_FRAMES + [(14, None), (15, ""), (16, "[1]"), (17, '{"type":"Trade"}')])
    counts = {r["frame_type"]: r["frames"] for r in feed_ops.frame_type_counts(frames).collect()}
    assert counts == {"(none)": 12, "error": 1, "malformed": 4, "Trade": 1}


def _records(spark, values):
    t0 = dt.datetime(2024, 9, 20, 12, 0, 0)
    rows = [
        (None, None if v is None else v.encode(), "market-trades", 0, i, t0 + dt.timedelta(seconds=i), 1)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_topic_coercion_and_reasons(spark):
    # Made-up record values, one per decoding rule.
    values = [
        '{"assetId":7,"price":"1.5","timestamp":"2024-09-20T12:00:00Z","size":1}',
        '{"assetId":true,"price":"NaN","timestamp":"2024-09-20T12:00:00Z","size":1}',
        '{"assetId":"A","price":{"v":1},"timestamp":"2024-09-20T12:00:00Z","size":1}',
        '{"assetId":"A","price":1,"timestamp":"2024-09-20T12:00:00z","size":1}',
        '{"assetId":"A","price":1,"timestamp":1726833600000,"size":1}',
        '{"assetId":"A","price":1,"timestamp":"2024-02-30T00:00:00Z","size":1}',
        '{"assetId":null,"price":1,"timestamp":"2024-09-20T12:00:00Z","size":1}',
        '{"assetId":"A","price":1,"timestamp":"2024-09-20T12:00:00Z"}',
        "",
        None,
        '{"assetId":"A","price":1,"timestamp":"2024-09-20T12:00:00Z","size":1} trailing',
        '{"assetId":"A","price":1e999,"timestamp":"2024-09-20T12:00:00Z","size":1}',
    ]
    facts = topic_ops.message_facts(_records(spark, values))
    reasons = {r["offset"]: r["reason"] for r in facts.collect()}
    assert reasons == {
        0: None,
        1: None,
        2: "bad_field",
        3: "bad_timestamp",
        4: "bad_timestamp",
        5: "bad_timestamp",
        6: "bad_field",
        7: "bad_field",
        8: "malformed_json",
        9: "malformed_json",
        10: "malformed_json",
        11: None,
    }
    puts = {r["seq"]: r for r in topic_ops.accepted_puts(facts).collect()}
    assert puts[0]["row_key"] == "7_2024-09-20T12:00:00Z" and puts[0]["price"] == 1.5
    assert puts[1]["symbol"] == "true"
    assert puts[11]["price"] == float("inf")


def test_ingest_replay_and_cross_batch_overwrite(spark, scratch):
    # Made-up records: the second batch overwrites A and is then replayed.
    store = TradeStore(spark, f"{scratch}/store").ensure()
    first = _records(spark, ['{"assetId":"A","price":1,"timestamp":"2024-09-20T12:00:00Z","size":1}'])
    second = _records(
        spark,
        [
            '{"assetId":"A","price":1,"timestamp":"2024-09-20T12:00:00Z","size":1}',
            '{"assetId":"A","price":2,"timestamp":"2024-09-20T12:00:00Z","size":3}',
        ],
    )
    ingest_records(first, store, f"{scratch}/rejects")
    ingest_records(second, store, f"{scratch}/rejects")
    ingest_records(second, store, f"{scratch}/rejects")  # replay of the same batch
    rows = [tuple(r) for r in current_trades(store.current()).collect()]
    assert rows == [("A_2024-09-20T12:00:00Z", 2.0, 1726833600000, 3.0)]


def test_empty_input_gives_null_figures(spark):
    empty = spark.createDataFrame([], "row_key string, price double, timestamp bigint, size double, seq bigint")
    row = report_figures(latest_per_key(empty)).collect()[0]
    assert row["avg_price"] is None and row["total_size"] is None


def test_cell_bytes_fixtures(spark):
    df = spark.createDataFrame([(63000.5, 1726833600123, 0.25), (-1.5, -1, None)], "p double, t bigint, s double")
    out = df.select(
        F.hex(double_to_cell("p")).alias("p"),
        F.hex(long_to_cell("t")).alias("t"),
        F.hex(double_to_cell("s")).alias("s"),
    ).collect()
    assert tuple(out[0]) == ("40EEC31000000000", "000001920F4DA67B", "3FD0000000000000")
    assert tuple(out[1]) == ("BFF8000000000000", "FFFFFFFFFFFFFFFF", None)
    back = df.select(
        cell_to_double(double_to_cell("p")).alias("p"), cell_to_long(long_to_cell("t")).alias("t")
    ).collect()
    assert [tuple(r) for r in back] == [(63000.5, 1726833600123), (-1.5, -1)]


def test_cells_round_trip_and_newest_version(spark):
    current = spark.createDataFrame(
        [("K1", 1.25, 5, 0.5), ("K2", -3.0, -7, 0.0)], "row_key string, price double, timestamp bigint, size double"
    )
    cells = export_cells(current).withColumn("version", F.lit(1).cast("bigint"))
    newer = spark.createDataFrame(
        [
            ("K1", "price-info", "price", bytes.fromhex("4000000000000000"), 2),
            ("K1", "meta", "price", bytes.fromhex("4010000000000000"), 9),
            ("K2", "price-info", "size", b"short", 3),
            ("K3", "price-info", "note", b"free text", 1),
        ],
        CELL_SCHEMA,
    )
    rows = {r["assetId"]: tuple(r)[1:] for r in import_cells(cells.unionByName(newer)).collect()}
    assert rows == {"K1": (2.0, 5, 0.5), "K2": (-3.0, -7, None), "K3": (None, None, None)}


def test_instants_strict_and_floored(spark):
    texts = [
        ("2024-09-20T12:00:00.1239999Z", 1726833600123),
        ("1969-12-31T23:59:59.9999Z", -1),
        ("2024-09-20T12:00:01.123456789Z", 1726833601123),
        ("2024-09-20 12:00:00Z", None),
        ("2024-09-20T12:00:00+00:00", None),
        ("2024-09-20", None),
        ("2024-09-20T24:00:00Z", None),
        ("2024-09-20T12:00:00.1234567890Z", None),
        ("2024-09-20T12:00:00Z\n", None),
    ]
    df = spark.createDataFrame(texts, "t string, expected bigint")
    out = df.select("expected", instant_millis(F.col("t")).alias("ms"), utc_date(instant_millis(F.col("t"))).alias("d"))
    rows = out.collect()
    assert [r["ms"] for r in rows] == [r["expected"] for r in rows]
    assert rows[1]["d"] == dt.date(1969, 12, 31)


def test_topic_keyed_by_row_spreads_partitions_and_keeps_winners(spark, scratch):
    from tradeflow.sources.topic import Topic

    one = PipelinePaths.under(f"{scratch}/one")
    many = PipelinePaths.under(f"{scratch}/many")
    many = PipelinePaths(
        topic=Topic(path=many.topic.path, partitions=4),
        store=many.store,
        feed_rejects=many.feed_rejects,
        ingest_rejects=many.ingest_rejects,
        checkpoints=many.checkpoints,
        figures=many.figures,
    )
    frames, subs = _trade_frames(spark), _subscriptions(spark)
    single = sorted(map(tuple, current_trades(feed_to_store(spark, frames, subs, one)).collect()))
    spread = sorted(map(tuple, current_trades(feed_to_store(spark, frames, subs, many)).collect()))
    assert single == spread
    records = spark.read.parquet(many.topic.path)
    keys = records.select(F.col("key").cast("string").alias("k"), "partition").distinct().collect()
    assert len({r["k"] for r in keys}) == len(keys)  # one partition per row key
    assert {r["k"] for r in keys} >= {"X_BTC_2024-09-20T12:00:00.1234567Z"}


def test_subscription_edge_cases(spark):
    now = dt.datetime(2024, 9, 1)
    frames = _trade_frames(spark)
    # no active entry at all: every object is out of scope, only malformed frames are reported
    nothing = spark.createDataFrame([(1, "data_type", "trade", False, now)], SUBSCRIPTION_SCHEMA)
    classified = feed_ops.classify_frames(frames, nothing)
    assert {r["seq"]: r["reason"] for r in feed_ops.feed_rejects(classified).collect()} == {12: "malformed_json"}
    assert feed_ops.published_trades(classified).count() == 0
    # a symbol listed twice, once inactive, still counts as subscribed, and only once
    twice = spark.createDataFrame(
        [
            (1, "data_type", "trade", True, now),
            (2, "symbol_id", "X_BTC", True, now),
            (3, "symbol_id", "X_BTC", False, now),
            (4, "symbol_id", "X_BTC", True, now),
        ],
        SUBSCRIPTION_SCHEMA,
    )
    published = sorted(r["seq"] for r in feed_ops.published_trades(feed_ops.classify_frames(frames, twice)).collect())
    assert published == [0, 1, 2, 3, 4, 13]


def test_named_entry_points(spark, scratch):
    from tradeflow.operators.rejects import rejected_records
    from tradeflow.sources.store import scan_trades, upsert_trades

    classified = feed_ops.classify_frames(_trade_frames(spark), _subscriptions(spark))
    assert rejected_records(classified, "feed").count() == len(EXPECTED_FEED_REASONS)
    facts = topic_ops.message_facts(_records(spark, ["", '{"assetId":"A","price":1,"timestamp":"x","size":1}']))
    assert {r["reason"] for r in rejected_records(facts, "ingest").collect()} == {"malformed_json", "bad_timestamp"}
    with pytest.raises(ValueError):
        rejected_records(facts, "other")

    shaped = sorted(r["seq"] for r in feed_ops.filter_trade_shaped(_frames(spark, EDGE_FRAMES)).collect())
    assert shaped == [0, 1, 2, 3, 4, 5, 7, 8, 9, 10, 11, 13]

    store = TradeStore(spark, f"{scratch}/store").ensure()
    good = _records(spark, ['{"assetId":"A","price":2,"timestamp":"2024-09-20T12:00:00Z","size":3}'])
    upsert_trades(topic_ops.accepted_puts(topic_ops.message_facts(good)), store)
    assert [tuple(r) for r in scan_trades(store).collect()] == [("A_2024-09-20T12:00:00Z", 2.0, 1726833600000, 3.0)]


def test_numbers_used_as_text_stay_as_written(spark):
    # Made-up record values; the last one nests a member of the same name.
    ids = {"7": "7", "7.0": "7.0", "1e2": "1e2", "1.10": "1.10", "-0.50": "-0.50", "true": "true", '"8.0"': "8.0"}
    values = [f'{{"assetId" : {written},"price":1,"timestamp":1.50,"size":1}}' for written in ids]
    values.append('{"more":{"assetId":9.0},"assetId":7.0,"price":1,"timestamp":1.50,"size":1}')
    rows = [(None, value.encode(), "market-trades", 0, i, dt.datetime(2026, 2, 2), 1) for i, value in enumerate(values)]
    found = topic_ops.decode_messages(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)).orderBy("offset").collect()
    assert [row["assetId"] for row in found] == [*ids.values(), "7.0"]
    assert {row["timestamp"] for row in found} == {"1.50"}
