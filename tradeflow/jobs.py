"""Runnable jobs over a folder of tables.

Each job takes a session and the folder that holds the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that write
(topic records, the store, rejects, snapshots, checkpoints) write under a
fresh folder below the session's checkpoint root, and return what they
wrote, read back.

Input tables:

* ``feed_frames``     landed feed frames (seq, received_at, frame)
* ``subscriptions``   the feed subscription (kind, value, active)
* ``topic_messages``  records read from the trade topic (Kafka columns)
* ``trade_log``       puts into the trade store (seq, row_key, symbol, ...)
* ``trade_cells``     a cell dump of the keyed store
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators import feed as feed_ops
from tradeflow.operators import reports
from tradeflow.operators import topic as topic_ops
from tradeflow.operators.cells import export_cells
from tradeflow.operators.cells import import_cells as cells_to_rows
from tradeflow.operators.latest import current_trades as current_trade_rows
from tradeflow.operators.rejects import reject_counts
from tradeflow.plans.end_to_end import PipelinePaths, feed_to_report as run_feed_to_report
from tradeflow.plans.end_to_end import feed_to_store as run_feed_to_store
from tradeflow.plans.feed_to_topic import read_published, run_feed_to_topic
from tradeflow.plans.ingest import ingest_topic_batch as run_ingest_batch
from tradeflow.plans.ingest import recover_time_rejects as run_recovery
from tradeflow.plans.migration import migrate_cells, read_cell_dump
from tradeflow.plans.reporting import catalog_report as run_catalog_report
from tradeflow.plans.reporting import cells_to_report as run_cells_to_report
from tradeflow.plans.reporting import sql_over_trades as run_sql_over_trades
from tradeflow.plans.reporting import trade_report as run_trade_report
from tradeflow.plans.snapshot import snapshot_current as run_snapshot
from tradeflow.schemas import CELL_SCHEMA, TRADE_LOG_SCHEMA
from tradeflow.session import checkpoint_root, new_work_dir
from tradeflow.sources.catalog import PLAIN_LOG
from tradeflow.sources.feed import read_feed, read_subscriptions
from tradeflow.sources.store import TradeStore, as_store_puts, current_rows
from tradeflow.sources.topic import Topic, read_topic
from tradeflow.streaming.jobs import start_feed_to_topic, start_ingest
from tradeflow.streaming.live_report import latest_figures, start_live_report
from tradeflow.streaming.service import IngestService

# Trigger for the job runs below: process everything available, then stop.
RUN_ONCE = {"availableNow": True}

# Default SQL of sql_over_trades: the report's two figures and the row count.
DEFAULT_TRADES_SQL = (
    "SELECT COUNT(*) AS trades, AVG(price) AS avg_price, SUM(size) AS total_size FROM trades"
)


def _table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _landed(folder: str, name: str) -> str:
    """The table as a file stream wants it: a pattern, which matches this one name."""
    return f"{folder.rstrip('/')}/{name}[.]parquet"


def _frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, _table(folder, "feed_frames"))


def _subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return read_subscriptions(spark, _table(folder, "subscriptions"))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, Topic(path=_table(folder, "topic_messages")))


def _trade_log(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TRADE_LOG_SCHEMA).parquet(_table(folder, "trade_log"))


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(CELL_SCHEMA).parquet(_table(folder, "trade_cells"))


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return current_rows(_trade_log(spark, folder))


def _pipeline_paths(spark: SparkSession, purpose: str) -> PipelinePaths:
    return PipelinePaths.under(new_work_dir(spark, purpose))


def _current_as_published(current: DataFrame) -> DataFrame:
    return current_trade_rows(current)


# ---------------------------------------------------------------- feed stage


def frame_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed frames per frame type, malformed frames as their own class."""
    return feed_ops.frame_type_counts(_frames(spark, folder))


def subscribed_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Landed frames matching an active data type and an active symbol."""
    return feed_ops.subscribed_frames(_frames(spark, folder), _subscriptions(spark, folder))


def normalize_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trades of all trade-shaped frames, no subscription filter."""
    return feed_ops.normalize_trades(_frames(spark, folder))


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every frame the feed stage drops, with its reason."""
    classified = feed_ops.classify_frames(_frames(spark, folder), _subscriptions(spark, folder))
    return feed_ops.feed_rejects(classified)


def feed_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour of capture time: frames received, published, rejected and out of scope."""
    classified = feed_ops.classify_frames(_frames(spark, folder), _subscriptions(spark, folder))
    return feed_ops.feed_gap_report(classified)


def subscription_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per active subscribed symbol: in-scope frames, published trades and rows they store."""
    subscriptions = _subscriptions(spark, folder)
    classified = feed_ops.classify_frames(_frames(spark, folder), subscriptions)
    return feed_ops.subscription_coverage(classified, subscriptions)


def traded_volume_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, the volume traded on the feed against the volume that the trade table keeps."""
    return feed_ops.traded_volume(_frames(spark, folder), _subscriptions(spark, folder))


def feed_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish in-scope trades to an offline topic, write rejects; return the published messages."""
    paths = _pipeline_paths(spark, "feed-to-topic")
    run_feed_to_topic(_frames(spark, folder), _subscriptions(spark, folder), paths.topic, paths.feed_rejects)
    return read_published(spark, paths.topic)


def feed_to_topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The feed stage as a checkpointed file stream; return what it published."""
    paths = _pipeline_paths(spark, "feed-to-topic-stream")
    frames = read_feed(spark, _landed(folder, "feed_frames"), streaming=True)
    query = start_feed_to_topic(
        frames,
        _subscriptions(spark, folder),
        paths.topic,
        paths.feed_rejects,
        checkpoint=f"{paths.checkpoints}/feed",
        trigger=RUN_ONCE,
        published_index=f"{paths.checkpoints}/published",
    )
    query.awaitTermination()
    return read_published(spark, paths.topic)


# --------------------------------------------------------------- ingest stage


def decode_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trades of every topic record that decodes."""
    return topic_ops.decode_messages(_records(spark, folder))


def topic_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record the ingest stage drops, with its reason."""
    return topic_ops.topic_rejects(topic_ops.message_facts(_records(spark, folder)))


def ingest_topic_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the topic dump into a new trade store; return its current rows."""
    paths = _pipeline_paths(spark, "ingest-batch")
    store = TradeStore(spark, paths.store)
    current = run_ingest_batch(_records(spark, folder), store, paths.ingest_rejects)
    return _current_as_published(current)


def ingest_topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into a new trade store in micro-batches; return its current rows."""
    paths = _pipeline_paths(spark, "ingest-stream")
    store = TradeStore(spark, paths.store)
    records = read_topic(spark, Topic(path=_landed(folder, "topic_messages")), streaming=True)
    query = start_ingest(records, store, paths.ingest_rejects, f"{paths.checkpoints}/ingest", RUN_ONCE)
    query.awaitTermination()
    return _current_as_published(store.current())


def ingest_until_stopped(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest service until all records are taken; return its accounts per topic partition."""
    topic = Topic(path=_landed(folder, "topic_messages"))
    service = IngestService(spark, topic, new_work_dir(spark, "ingest-service"))
    service.run(stop_requested=lambda: service.rounds > 0)
    return service.accounts()


def recover_time_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the topic, then replay its rejects: store and return trades whose time was only written otherwise."""
    paths = _pipeline_paths(spark, "recover")
    store = TradeStore(spark, paths.store)
    run_ingest_batch(_records(spark, folder), store, paths.ingest_rejects)
    return run_recovery(store, paths.ingest_rejects)


def lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset, lag of accepted topic records behind exchange time (threshold 60 s)."""
    return topic_ops.lateness_profile(topic_ops.message_facts(_records(spark, folder)))


def live_report_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into a store, refreshing the report figures each micro-batch; return the latest."""
    paths = _pipeline_paths(spark, "live-report")
    store = TradeStore(spark, paths.store)
    records = read_topic(spark, Topic(path=_landed(folder, "topic_messages")), streaming=True)
    query = start_live_report(
        records, store, paths.ingest_rejects, paths.figures, f"{paths.checkpoints}/live", RUN_ONCE
    )
    query.awaitTermination()
    return latest_figures(spark, paths.figures)


# ------------------------------------------------------------------ end to end


def feed_to_store(spark: SparkSession, folder: str) -> DataFrame:
    """Both stages in batch, landed frames to current trade rows."""
    paths = _pipeline_paths(spark, "feed-to-store")
    current = run_feed_to_store(spark, _frames(spark, folder), _subscriptions(spark, folder), paths)
    return _current_as_published(current)


def feed_to_store_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Both stages as streams joined by the topic, each with its own checkpoint."""
    paths = _pipeline_paths(spark, "feed-to-store-stream")
    frames = read_feed(spark, _landed(folder, "feed_frames"), streaming=True)
    checkpoints = paths.checkpoints
    feed_query = start_feed_to_topic(
        frames, _subscriptions(spark, folder), paths.topic, paths.feed_rejects, f"{checkpoints}/feed", trigger=RUN_ONCE,
        published_index=f"{checkpoints}/published",
    )
    feed_query.awaitTermination()
    store = TradeStore(spark, paths.store)
    ingest_query = start_ingest(
        read_topic(spark, paths.topic, streaming=True), store, paths.ingest_rejects, f"{checkpoints}/ingest", RUN_ONCE,
        by_offset=True,
    )
    ingest_query.awaitTermination()
    return _current_as_published(store.current())


def feed_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Both stages in batch, then avg_price and total_size over current rows."""
    paths = _pipeline_paths(spark, "feed-to-report")
    return run_feed_to_report(spark, _frames(spark, folder), _subscriptions(spark, folder), paths)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects per stage and reason across the feed and ingest stages."""
    classified = feed_ops.classify_frames(_frames(spark, folder), _subscriptions(spark, folder))
    feed_side = feed_ops.feed_rejects(classified)
    ingest_side = topic_ops.topic_rejects(topic_ops.message_facts(_records(spark, folder)))
    return reject_counts(feed_side, ingest_side)


# --------------------------------------------------------- trade table reports


def current_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Every current row of the put log, the row key shown as assetId."""
    return _current_as_published(_current(spark, folder))


def trade_report(spark: SparkSession, folder: str) -> DataFrame:
    """avg_price and total_size over current rows, as SQL over a view."""
    return run_trade_report(spark, _current(spark, folder))


def sql_over_trades(spark: SparkSession, folder: str, query: str = DEFAULT_TRADES_SQL) -> DataFrame:
    """User SQL over current rows registered as view ``trades``."""
    return run_sql_over_trades(spark, _current(spark, folder), query, "trades")


def catalog_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the put log in the catalog where it lies; avg_price through the catalog."""
    database = f"{checkpoint_root(spark)}/databases/market_data.db"
    return run_catalog_report(spark, _table(folder, "trade_log"), database_location=database, layout=PLAIN_LOG)


def symbol_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: trades, average price, total size, first and last exchange time."""
    return reports.symbol_report(_current(spark, folder))


def daily_symbol_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and trade date: trades, average, lowest and highest price, total size."""
    return reports.daily_symbol_report(_current(spark, folder))


def daily_vwap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and trade date: size-weighted average price and total size over current rows."""
    return reports.daily_vwap_report(_current(spark, folder))


def store_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per trade date: when the newest put arrived and how many puts came over a day late."""
    return reports.store_freshness(_trade_log(spark, folder), spark.read.parquet(_table(folder, "put_arrivals")))


def latest_trade_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, the current row with the latest exchange time."""
    return reports.latest_trade_per_symbol(_current(spark, folder))


def symbol_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and UTC minute: open, high, low, close price and total size of current trades."""
    return reports.symbol_minute_bars(_current(spark, folder))


def symbol_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: days with trades, last close and standard deviation of daily returns."""
    return reports.symbol_volatility(_current(spark, folder))


def venue_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per trade date and spot pair, each venue's average price beside the lowest and highest."""
    return reports.venue_price_gap(_current(spark, folder))


def overwrite_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row keys with two or more puts, the winner and the size the others lost."""
    return reports.overwrite_audit(_trade_log(spark, folder))


def volume_undercount(spark: SparkSession, folder: str) -> DataFrame:
    """Size over all puts against size over current rows."""
    return reports.volume_undercount(_trade_log(spark, folder))


def approx_keys_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct row keys per trade date."""
    return reports.approx_keys_per_day(_trade_log(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per symbol."""
    return reports.approx_price_quantiles(_current(spark, folder))


# Catalog name of the snapshot of current rows.
SNAPSHOT_NAME = "trade_snapshot"
SNAPSHOT_DATABASE = "default"


def snapshot_current(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the put log into a new snapshot version partitioned by trade date.

    Versions go below ``<checkpoint root>/snapshots``; each run points the
    catalog table ``trade_snapshot`` to the newest one.
    """
    root = f"{checkpoint_root(spark)}/snapshots"
    return run_snapshot(spark, _trade_log(spark, folder), root, SNAPSHOT_NAME, SNAPSHOT_DATABASE)


# ----------------------------------------------------------------------- cells


def store_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows as a cell dump: three 8-byte cells per row key."""
    return export_cells(_current(spark, folder))


def import_cells(spark: SparkSession, folder: str) -> DataFrame:
    """A cell dump mapped to typed rows, one per row key."""
    return cells_to_rows(_cells(spark, folder))


def migrate_cell_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load the old store's cell dump beside the put log; return the trade table's current rows."""
    root = new_work_dir(spark, "migration")
    store = TradeStore(spark, f"{root}/store", earlier=as_store_puts(_trade_log(spark, folder)))
    cells = read_cell_dump(spark, _table(folder, "trade_cells"))
    current = migrate_cells(cells, store, f"{root}/staging", f"{root}/quarantine")
    return current.select("row_key", "symbol", "price", "timestamp", "size", "trade_date")


def cells_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """avg_price and total_size over rows imported from a cell dump."""
    return run_cells_to_report(_cells(spark, folder))



# ----------------------------------------------------- reference SQL (DuckDB)
# What the put-log jobs return, stated in DuckDB SQL over the input tables
# registered as views under their names.  Tests compare the jobs with these.

CURRENT_ROWS_SQL = """
    SELECT * FROM trade_log
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY seq DESC) = 1
"""

CURRENT_TRADES_SQL = f"""
    SELECT row_key AS assetId, price, "timestamp", size FROM ({CURRENT_ROWS_SQL})
"""

SNAPSHOT_ROWS_SQL = f"""
    SELECT seq, row_key, symbol, price, "timestamp", size, trade_date FROM ({CURRENT_ROWS_SQL})
"""

TRADE_FIGURES_SQL = f"""
    SELECT avg(price) AS avg_price, sum(size) AS total_size FROM ({CURRENT_ROWS_SQL})
"""

CATALOG_AVG_PRICE_SQL = f"""
    SELECT avg(price) AS avg_price FROM ({CURRENT_ROWS_SQL})
"""

TRADES_COUNT_AND_FIGURES_SQL = f"""
    SELECT count(*) AS trades, avg(price) AS avg_price, sum(size) AS total_size
    FROM ({CURRENT_ROWS_SQL})
"""

SYMBOL_REPORT_SQL = f"""
    SELECT symbol, count(*) AS trades, avg(price) AS avg_price, sum(size) AS total_size,
           min("timestamp") AS first_ts, max("timestamp") AS last_ts
    FROM ({CURRENT_ROWS_SQL})
    GROUP BY symbol
"""

DAILY_SYMBOL_REPORT_SQL = f"""
    SELECT symbol, trade_date, count(*) AS trades, avg(price) AS avg_price,
           min(price) AS min_price, max(price) AS max_price, sum(size) AS total_size
    FROM ({CURRENT_ROWS_SQL})
    GROUP BY symbol, trade_date
"""

LATEST_TRADE_PER_SYMBOL_SQL = f"""
    SELECT symbol, row_key, price, "timestamp", size
    FROM ({CURRENT_ROWS_SQL})
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, seq DESC) = 1
"""

SYMBOL_MINUTE_BARS_SQL = f"""
    SELECT symbol, CAST(floor("timestamp" / 60000) * 60000 AS BIGINT) AS bar_start_ms,
           count(*) AS trades,
           first(price ORDER BY "timestamp", seq) AS open,
           max(price) AS high, min(price) AS low,
           first(price ORDER BY "timestamp" DESC, seq DESC) AS close,
           sum(size) AS total_size
    FROM ({CURRENT_ROWS_SQL})
    GROUP BY ALL
"""

OVERWRITE_AUDIT_SQL = """
    WITH puts AS (SELECT DISTINCT seq, row_key, price, size FROM trade_log),
    ranked AS (
        SELECT *, max(seq) OVER (PARTITION BY row_key) AS top,
               count(*) OVER (PARTITION BY row_key) AS n
        FROM puts
    )
    SELECT row_key, any_value(n) AS puts, max(seq) AS winning_seq,
           arg_max(price, seq) AS winning_price, arg_max(size, seq) AS winning_size,
           sum(size) FILTER (WHERE seq <> top) AS overwritten_size
    FROM ranked WHERE n >= 2
    GROUP BY row_key
"""

VOLUME_UNDERCOUNT_SQL = """
    WITH puts AS (SELECT DISTINCT seq, row_key, size FROM trade_log),
    cur AS (
        SELECT * FROM puts
        QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY seq DESC) = 1
    )
    SELECT (SELECT count(*) FROM puts) AS puts,
           (SELECT count(*) FROM cur) AS current_rows,
           (SELECT sum(size) FROM puts) AS put_size,
           (SELECT sum(size) FROM cur) AS stored_size,
           (SELECT sum(size) FROM puts) - (SELECT sum(size) FROM cur) AS lost_size
"""

DAILY_VWAP_SQL = """
    SELECT symbol, trade_date, CASE WHEN sum(size) <> 0 THEN sum(price * size) / sum(size) END AS vwap, sum(size) AS total_size
    FROM (SELECT * FROM trade_log QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY seq DESC) = 1)
    GROUP BY symbol, trade_date
"""

STORE_FRESHNESS_SQL = """
    SELECT trade_date, max(arrived_at AT TIME ZONE 'UTC') AS newest_arrival,
           count(*) FILTER (WHERE epoch_us(arrived_at) > timestamp * 1000 + 86400000000) AS late_puts
    FROM (SELECT DISTINCT seq, trade_date, timestamp FROM trade_log)
    LEFT JOIN (SELECT DISTINCT seq, arrived_at FROM put_arrivals) USING (seq)
    GROUP BY trade_date
"""

SYMBOL_VOLATILITY_SQL = f"""
    WITH closes AS (
        SELECT symbol, trade_date, arg_max(price, ("timestamp", seq)) AS close
        FROM ({CURRENT_ROWS_SQL}) GROUP BY ALL
        HAVING isfinite(close) AND close > 0
    ),
    returns AS (
        SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date)) AS daily_return FROM closes
    )
    SELECT symbol, count(*) AS days, arg_max(close, trade_date) AS last_close, stddev_samp(daily_return) AS volatility
    FROM returns GROUP BY symbol
"""

VENUE_PRICE_GAP_SQL = f"""
    WITH means AS (
        SELECT trade_date, regexp_extract(symbol, '^[^_]+_SPOT_(.*)$', 1) AS pair, split_part(symbol, '_', 1) AS venue,
               count(*) AS trades, avg(price) AS avg_price
        FROM ({CURRENT_ROWS_SQL})
        WHERE regexp_full_match(symbol, '[^_]+_SPOT_[^_]+_[^_]+')
        GROUP BY ALL
    )
    SELECT *, min(avg_price) OVER same AS low_avg_price, max(avg_price) OVER same AS high_avg_price
    FROM means
    WINDOW same AS (PARTITION BY trade_date, pair)
    QUALIFY count(*) OVER same > 1
"""

REFERENCE_SQL = {
    "symbol_volatility": SYMBOL_VOLATILITY_SQL,
    "venue_price_gap": VENUE_PRICE_GAP_SQL,
    "daily_vwap_report": DAILY_VWAP_SQL,
    "store_freshness": STORE_FRESHNESS_SQL,
    "current_trades": CURRENT_TRADES_SQL,
    "snapshot_current": SNAPSHOT_ROWS_SQL,
    "trade_report": TRADE_FIGURES_SQL,
    "catalog_report": CATALOG_AVG_PRICE_SQL,
    "sql_over_trades": TRADES_COUNT_AND_FIGURES_SQL,
    "symbol_report": SYMBOL_REPORT_SQL,
    "daily_symbol_report": DAILY_SYMBOL_REPORT_SQL,
    "latest_trade_per_symbol": LATEST_TRADE_PER_SYMBOL_SQL,
    "symbol_minute_bars": SYMBOL_MINUTE_BARS_SQL,
    "overwrite_audit": OVERWRITE_AUDIT_SQL,
    "volume_undercount": VOLUME_UNDERCOUNT_SQL,
}

__all__ = [name for name, value in list(globals().items()) if not name.startswith("_") and callable(value) and getattr(value, "__module__", None) == __name__]
