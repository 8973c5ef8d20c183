"""The published put log and the snapshot table as catalog users see them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tradeflow import jobs
from tradeflow.plans.snapshot import snapshot_current
from tradeflow.schemas import TRADE_LOG_SCHEMA
from tradeflow.session import checkpoint_root
from tradeflow.sources.catalog import PLAIN_LOG, catalog_avg_price, publish_table, refresh_published


def files_below(folder):
    return {os.path.join(top, name) for top, _, names in os.walk(folder) for name in names}


def test_publishing_copies_no_puts(spark, tables):
    root = checkpoint_root(spark).removeprefix("file:")
    before = files_below(root)
    published = jobs.catalog_report(spark, tables["small"]).collect()
    assert published == jobs.trade_report(spark, tables["small"]).select("avg_price").collect()
    assert files_below(root) == before


def test_plain_log_sees_rows_written_later(spark, scratch):
    put = lambda seq, price: spark.createDataFrame([(seq, "A_t", "A", price, 0, 1.0)], "seq long, row_key string, symbol string, price double, timestamp long, size double").withColumn(
        "trade_date", F.to_date(F.lit("2026-02-02"))
    )
    log = f"{scratch}/it's a log"
    put(1, 1.0).write.parquet(log)
    try:
        for _ in range(2):
            published = publish_table(spark, log, "tf_plain", "prices", f"{scratch}/db", PLAIN_LOG)
        assert [r.col_name for r in published.description.collect()] == ["asset_id", "price", "timestamp", "size"]
        put(2, 5.0).write.mode("append").parquet(log)
        refresh_published(spark, "tf_plain", "prices")
        assert [r.avg_price for r in catalog_avg_price(spark, "tf_plain", "prices").collect()] == [5.0]
    finally:
        spark.sql("USE default")


def test_snapshot_is_a_partitioned_table_that_a_rerun_replaces(spark, scratch, tables):
    log = spark.read.parquet(f"{tables['small']}/trade_log.parquet")
    name = "snapshot_of_trades"
    spark.sql(f"CREATE OR REPLACE VIEW default.{name} AS SELECT 1 AS old")
    first = snapshot_current(spark, log, f"{scratch}/snapshots", name, "default")
    assert spark.catalog.getTable(f"default.{name}").tableType == "EXTERNAL"
    assert [c.name for c in spark.catalog.listColumns(f"default.{name}") if c.isPartition] == ["trade_date"]
    day = log.agg(F.min("trade_date")).first()[0]
    for rows in (log, log.where(F.col("trade_date") > day), log):
        kept = snapshot_current(spark, rows, f"{scratch}/snapshots", name, "default")
        table = spark.table(f"default.{name}")
        assert table.columns == TRADE_LOG_SCHEMA.names
        assert sorted(map(tuple, table.collect())) == sorted(map(tuple, kept.collect()))
        assert (table.where(F.col("trade_date") == day).count() > 0) == (rows is log)
    assert kept.count() == first.count()
