"""DataFrame helpers over decoded trades (assetId, price, timestamp text, size)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.instants import instant_millis, utc_date
from tradeflow.functions.keys import row_key


def with_row_key(trades: DataFrame) -> DataFrame:
    """Add ``row_key`` = assetId + "_" + timestamp text, both verbatim."""
    return trades.withColumn("row_key", row_key(F.col("assetId"), F.col("timestamp")))


def with_epoch_millis(trades: DataFrame) -> DataFrame:
    """Replace the timestamp text with epoch milliseconds (floored) and add the UTC trade_date.

    Rows whose text is not a strict ISO instant are dropped; run ``with_row_key``
    first, since the key keeps the text verbatim.
    """
    millis = instant_millis(F.col("timestamp"))
    return (
        trades.withColumn("timestamp", millis)
        .where(F.col("timestamp").isNotNull())
        .withColumn("trade_date", utc_date(F.col("timestamp")))
    )
