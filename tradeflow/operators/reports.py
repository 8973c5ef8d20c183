"""Reports over the trade table.

All reports group with aggregates that combine partially before the shuffle
(count, sum, min/max, max_by, HyperLogLog, quantile sketches), so a hot symbol
or date never sends its raw rows to a single task.  Rounding is left to the
caller; the operators return full-precision doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.jsonfields import is_finite

QUANTILES = (0.05, 0.5, 0.95)
MILLIS_PER_MINUTE = 60_000


def report_figures(current: DataFrame) -> DataFrame:
    """One row: plain mean of price and sum of size; NULL for both on no rows."""
    return current.agg(F.avg("price").alias("avg_price"), F.sum("size").alias("total_size"))


def avg_price(current: DataFrame) -> DataFrame:
    """One row: ``avg_price``, the mean of price, not weighted by size."""
    return current.agg(F.avg("price").alias("avg_price"))


def total_size(current: DataFrame) -> DataFrame:
    """One row: ``total_size``, the sum of size."""
    return current.agg(F.sum("size").alias("total_size"))


def symbol_report(current: DataFrame) -> DataFrame:
    """Per symbol (verbatim text): trades, avg_price, total_size, first_ts, last_ts."""
    return current.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.avg("price").alias("avg_price"),
        F.sum("size").alias("total_size"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def daily_symbol_report(current: DataFrame) -> DataFrame:
    """Per symbol and exchange date: trades, avg/min/max price and total size."""
    return current.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("trades"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("size").alias("total_size"),
    )


def daily_vwap_report(current: DataFrame) -> DataFrame:
    """Per symbol and exchange date: size-weighted average price, NULL without any size, and total size."""
    total = F.sum("size")
    vwap = F.when(total != 0, F.sum(F.col("price") * F.col("size")) / total)
    return current.groupBy("symbol", "trade_date").agg(vwap.alias("vwap"), total.alias("total_size"))


def store_freshness(log: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per exchange date: the newest arrival of its puts, and how many came over a day after their trade."""
    puts = log.select("seq", "trade_date", "timestamp").dropDuplicates(["seq"])
    arrived = puts.join(arrivals.select("seq", "arrived_at").dropDuplicates(["seq"]), "seq", "left")
    late = F.unix_micros("arrived_at") > F.col("timestamp") * 1000 + 86_400_000_000
    return arrived.groupBy("trade_date").agg(F.max("arrived_at").alias("newest_arrival"), F.count_if(late).alias("late_puts"))


def symbol_volatility(current: DataFrame) -> DataFrame:
    """Per symbol: days with a close, the last close and the standard deviation of daily returns.

    A date's close is the price of its latest trade (ties to the greater seq);
    closes that are not finite and above 0 are skipped.  A return is the
    logarithm of a close over the one before it, however many days lie between.
    With fewer than two returns the volatility is NULL.  Trades are reduced to
    one close per symbol and date before the closes are put in order.
    """
    close = F.max_by("price", F.struct("timestamp", "seq")).alias("close")
    closes = current.groupBy("symbol", "trade_date").agg(close).where((F.col("close") > 0) & is_finite(F.col("close")))
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    returns = closes.withColumn("daily_return", F.log(F.col("close") / before))
    return returns.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"),
        F.max_by("close", "trade_date").alias("last_close"),
        F.stddev_samp("daily_return").alias("volatility"),
    )


def venue_price_gap(current: DataFrame) -> DataFrame:
    """Per trade date, spot pair and venue: trades and mean price, beside the pair's lowest and highest mean.

    A spot symbol is ``VENUE_SPOT_BASE_QUOTE`` with four parts that are not
    empty; the pair is ``BASE_QUOTE``.  Pairs with a single venue on a date are
    left out.  NaN is greater than any number.  Only one row per date, pair and
    venue is left when the venues are compared.
    """
    parts = F.split("symbol", "_")
    spot = (F.size(parts) == 4) & (parts[1] == "SPOT") & ~F.array_contains(parts, "")
    pair, venue = F.concat_ws("_", parts[2], parts[3]), parts[0]
    means = (
        current.where(spot)
        .groupBy("trade_date", pair.alias("pair"), venue.alias("venue"))
        .agg(F.count(F.lit(1)).alias("trades"), F.avg("price").alias("avg_price"))
    )
    together = Window.partitionBy("trade_date", "pair")
    compared = means.select(
        "*",
        F.min("avg_price").over(together).alias("low_avg_price"),
        F.max("avg_price").over(together).alias("high_avg_price"),
        F.count(F.lit(1)).over(together).alias("venues"),
    )
    return compared.where(F.col("venues") > 1).drop("venues")


def latest_trade_per_symbol(current: DataFrame) -> DataFrame:
    """Per symbol, the current row with the greatest exchange time, ties to the greater seq."""
    latest = F.max_by(
        F.struct("row_key", "price", "timestamp", "size"), F.struct("timestamp", "seq")
    )
    return current.groupBy("symbol").agg(latest.alias("_t")).select("symbol", "_t.*")


def symbol_minute_bars(current: DataFrame) -> DataFrame:
    """Per symbol and UTC minute of exchange time: trades, open, high, low, close and total size.

    open and close are the prices of the earliest and latest trade in the
    minute by exchange time, ties broken by seq; bar_start_ms is the minute's
    start in epoch milliseconds.
    """
    minute = F.floor(F.col("timestamp") / F.lit(MILLIS_PER_MINUTE))
    start = (minute * F.lit(MILLIS_PER_MINUTE)).cast("bigint")
    order = F.struct("timestamp", "seq")
    return current.groupBy("symbol", start.alias("bar_start_ms")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("total_size"),
    )


def key_puts(log: DataFrame, *shared: str) -> DataFrame:
    """Per row key over distinct puts: puts, put_size, winning seq, price and size.

    Copies of a put are first collapsed on (row_key, seq); hashing on both
    spreads a key with many puts over many tasks.  The per-key step then
    combines partially before its own shuffle.  ``shared`` names columns that
    are the same in all rows of a row key; they are passed on.
    """
    distinct_puts = log.groupBy("row_key", *shared, "seq").agg(
        F.first("price").alias("price"), F.first("size").alias("size")
    )
    return distinct_puts.groupBy("row_key", *shared).agg(
        F.count(F.lit(1)).alias("puts"),
        F.sum("size").alias("put_size"),
        F.max_by(F.struct("seq", "price", "size"), "seq").alias("_w"),
    ).select(
        "row_key",
        *shared,
        "puts",
        "put_size",
        F.col("_w.seq").alias("winning_seq"),
        F.col("_w.price").alias("winning_price"),
        F.col("_w.size").alias("winning_size"),
    )


def overwrite_audit(log: DataFrame) -> DataFrame:
    """Row keys with two or more distinct puts, the winner, and the size the others lost.

    The lost size is the sum of the other puts, never a difference: one huge,
    infinite or NaN winner would swallow them.  Only overwritten puts are
    counted, so row keys with a single put leave at the join.  Its hashed side
    has one row for each overwritten row key; the log streams past it unsorted,
    however many puts or copies a key has.  What is left is dealt out by put,
    so that no task collapses all puts of a key; a given number of partitions
    is not merged into larger ones, which keeps the tasks' memory low.
    """
    puts = log.select("row_key", "seq", "price", "size")
    last = puts.groupBy("row_key").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max_by("price", "seq").alias("last_price"),
        F.max_by("size", "seq").alias("last_size"),
    ).where("first_seq < last_seq")
    overwritten = puts.join(last.hint("shuffle_hash"), "row_key").where("seq < last_seq")
    partitions = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return key_puts(overwritten.repartition(partitions, "row_key", "seq"), "last_seq", "last_price", "last_size").select(
        "row_key",
        (F.col("puts") + 1).alias("puts"),
        F.col("last_seq").alias("winning_seq"),
        F.col("last_price").alias("winning_price"),
        F.col("last_size").alias("winning_size"),
        F.col("put_size").alias("overwritten_size"),
    )


def volume_undercount(log: DataFrame) -> DataFrame:
    """Size over all distinct puts against size over current rows, and what the table lost."""
    per_key = key_puts(log)
    totals = per_key.agg(
        F.coalesce(F.sum("puts"), F.lit(0)).cast("bigint").alias("puts"),
        F.count(F.lit(1)).alias("current_rows"),
        F.sum("put_size").alias("put_size"),
        F.sum("winning_size").alias("stored_size"),
    )
    return totals.withColumn("lost_size", F.col("put_size") - F.col("stored_size"))


def approx_keys_per_day(log: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per trade date, a HyperLogLog estimate of the distinct row keys (1% standard error)."""
    return log.groupBy("trade_date").agg(
        F.approx_count_distinct("row_key", rsd=relative_sd).cast("double").alias("row_keys")
    )


def approx_price_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol, approximate 5th, 50th and 95th percentile price (rank error about n/accuracy)."""
    q = F.percentile_approx("price", list(QUANTILES), accuracy)
    return current.groupBy("symbol").agg(q.alias("_q")).select(
        "symbol",
        F.col("_q")[0].alias("p05"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"),
    )
