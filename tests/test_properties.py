"""Round trips and conservation laws over generated rows."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

import bruteforce as B
from tradeflow.operators import feed as feed_ops
from tradeflow.operators import topic as topic_ops
from tradeflow.operators.cells import export_cells, import_cells
from tradeflow.operators.trades import with_epoch_millis, with_row_key
from tradeflow.sources.store import current_rows
from tradeflow.sources.topic import Topic, topic_records


def _random_trades(n, seed=7):
    # Made-up trades with extreme doubles, odd asset text and 0/3/6 fraction digits.
    rng = random.Random(seed)
    rows = []
    for seq in range(n):
        price = rng.choice([rng.uniform(-1e6, 1e6), rng.uniform(0, 1e-5), float(rng.randint(0, 10**9)), 0.0, -0.0])
        size = rng.choice([rng.uniform(0, 100), 5e-324, 1.7976931348623157e308, 0.0])
        when = dt.datetime(2026, 2, 2) + dt.timedelta(microseconds=rng.randint(0, 10**12))
        digits = rng.choice([0, 3, 6])
        text = when.strftime("%Y-%m-%dT%H:%M:%S") + ("" if digits == 0 else when.strftime(".%f")[: digits + 1]) + "Z"
        asset = rng.choice(["A", "b c", "é", "X_BTC", " pad "])
        rows.append((seq, asset, price, text, size))
    return rows


def test_decode_undoes_encode(spark):
    rows = _random_trades(300)
    trades = spark.createDataFrame(rows, "seq bigint, assetId string, price double, timestamp string, size double")
    records = topic_records(topic_ops.encode_messages(trades), Topic(path="unused"))
    decoded = topic_ops.decode_messages(records).select(
        F.col("offset").alias("seq"), "assetId", "price", "timestamp", "size"
    )
    assert sorted(map(tuple, decoded.collect())) == sorted(rows)


def test_row_key_and_millis_helpers(spark):
    rows = _random_trades(100)
    trades = spark.createDataFrame(rows, "seq bigint, assetId string, price double, timestamp string, size double")
    out = {r["seq"]: r for r in with_epoch_millis(with_row_key(trades)).collect()}
    for seq, asset, _price, text, _size in rows:
        assert out[seq]["row_key"] == f"{asset}_{text}"
        assert out[seq]["timestamp"] == B.instant_millis(text)


def test_accepted_plus_rejected_plus_out_of_scope_is_input(spark, tables):
    folder = tables["odd"]
    frames = spark.read.parquet(os.path.join(folder, "feed_frames.parquet"))
    subs = spark.read.parquet(os.path.join(folder, "subscriptions.parquet"))
    classified = feed_ops.classify_frames(frames, subs)
    published = feed_ops.published_trades(classified).count()
    rejected = feed_ops.feed_rejects(classified).count()
    out_of_scope = classified.where(~F.col("in_scope") & F.col("is_object")).select("seq").distinct().count()
    assert published + rejected + out_of_scope == frames.select("seq").distinct().count()

    records = spark.read.parquet(os.path.join(folder, "topic_messages.parquet"))
    facts = topic_ops.message_facts(records)
    accepted = facts.where(F.col("reason").isNull()).dropDuplicates(topic_ops.POSITION).count()
    rejected = topic_ops.topic_rejects(facts).count()
    assert accepted + rejected == records.dropDuplicates(topic_ops.POSITION).count()


def test_cells_round_trip_on_put_log(spark, tables):
    log = spark.read.parquet(os.path.join(tables["odd"], "trade_log.parquet"))
    current = current_rows(log).select("row_key", "price", "timestamp", "size")
    cells = export_cells(current).withColumn("version", F.lit(1).cast("bigint"))
    back = import_cells(cells).withColumnRenamed("assetId", "row_key")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, current.collect()))


def _instant_texts(n, seed=11):
    # Made-up time texts around the accepted form: valid ones, impossible dates and times,
    # fraction digits from 0 to 10, and wrong separators or zone markers.
    rng = random.Random(seed)
    texts = ["2024-02-29T00:00:00Z", "2023-02-29T00:00:00Z", "2026-12-31T23:59:59.999999999Z", "1970-01-01T00:00:00Z"]
    for _ in range(n):
        year = rng.choice([1969, 1970, 2000, 2023, 2024, 2026, 9999])
        parts = [
            f"{year:04d}",
            f"{rng.choice([1, 2, 6, 12, 13, 0]):02d}",
            f"{rng.choice([1, 28, 29, 30, 31, 32, 0]):02d}",
            f"{rng.choice([0, 12, 23, 24]):02d}",
            f"{rng.choice([0, 59, 60]):02d}",
            f"{rng.choice([0, 30, 59, 60, 61]):02d}",
        ]
        digits = rng.randint(0, 10)
        fraction = "" if digits == 0 else "." + "".join(rng.choice("0123456789") for _ in range(digits))
        sep = rng.choice(["T", "T", "T", " ", "t"])
        zone = rng.choice(["Z", "Z", "Z", "z", "", "+00:00"])
        texts.append(f"{parts[0]}-{parts[1]}-{parts[2]}{sep}{parts[3]}:{parts[4]}:{parts[5]}{fraction}{zone}")
    return texts


def test_instant_parser_matches_brute_force(spark):
    texts = _instant_texts(2000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from tradeflow.functions.instants import instant_millis

    got = {r["t"]: r["ms"] for r in df.select("t", instant_millis(F.col("t")).alias("ms")).collect()}
    for text in texts:
        assert got[text] == B.instant_millis(text), text
