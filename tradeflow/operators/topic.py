"""Trade topic: encoding messages and the ingest stage's decoding and validation.

A topic record's value is UTF-8 JSON ``{"assetId", "price", "timestamp",
"size"}`` written by possibly several producers, so decoding is lenient about
scalar types: assetId and timestamp may be JSON strings, numbers or booleans
(taken as text) and price and size may be numbers or strings holding a number,
NaN or Infinity.  Rejects, first match wins:

* ``malformed_json`` value NULL, empty or not one standard JSON object
* ``bad_field``      a field missing or null, or of an unusable type
* ``bad_timestamp``  time text not a strict ISO instant naming a real time

Records read twice from one topic position are copies; per-position outputs
drop them on a narrow projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions import jsonfields as J
from tradeflow.functions.instants import instant_millis, loose_instant_millis, utc_date
from tradeflow.functions.keys import row_key

INGEST_STAGE = "ingest"

MALFORMED_JSON = "malformed_json"
BAD_FIELD = "bad_field"
BAD_TIMESTAMP = "bad_timestamp"

POSITION = ["topic", "partition", "offset"]
MESSAGE_FIELDS = ("assetId", "price", "timestamp", "size")
TEXT_KINDS = (J.STRING, J.NUMBER, J.BOOLEAN)

# Name of the trade topic and the constant key its producer writes.
DEFAULT_TOPIC = "market-trades"
DEFAULT_MESSAGE_KEY = "market-trades"


def encode_messages(
    trades: DataFrame, key: str = DEFAULT_MESSAGE_KEY, by_row_key: bool = False
) -> DataFrame:
    """Trades to topic messages: a constant key (or the row key) and the trade as JSON.

    Input columns: seq, assetId, price, timestamp (text), size.  Output: seq,
    row_key (which messages must keep their order), key and value as UTF-8 bytes.  Non-finite numbers have no JSON form and are
    dropped (the feed stage reports them as ``non_finite`` before this point).
    """
    finite = J.is_finite(F.col("price")) & J.is_finite(F.col("size"))
    value = F.to_json(F.struct("assetId", "price", "timestamp", "size"))
    store_key = row_key(F.col("assetId"), F.col("timestamp"))
    message_key = store_key if by_row_key else F.lit(key)
    return trades.where(finite).select(
        "seq",
        store_key.alias("row_key"),
        message_key.cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


def message_values(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Topic records to (topic, partition, offset, timestamp, value text).

    The key is discarded unless named in ``carry`` with any other column to keep.
    """
    return records.select(
        *POSITION, "timestamp", F.col("value").cast("string").alias("value"), *carry
    )


def message_facts(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse each record value once and derive the typed trade and its reject reason.

    Columns: topic, partition, offset, timestamp (broker append time), value
    (text), assetId, price, time_text, size, millis (epoch ms of time_text or
    NULL), reason (NULL when accepted).
    """
    values = message_values(records, carry)
    parsed = J.with_members(values, values.columns, F.col("value"), MESSAGE_FIELDS)

    def as_text(name: str) -> Column:
        number = F.when(J.kind_of(name) == J.NUMBER, J.written_number(F.col("value"), name))
        return number.when(J.kind_of(name).isin(*TEXT_KINDS), J.scalar_text(J.value_of(name)))

    typed = J.evaluate_once(
        parsed,
        [*values.columns, "is_object"],
        {
            "assetId": as_text("assetId"),
            "price": J.numeric_value(J.kind_of("price"), J.value_of("price")),
            "time_text": as_text("timestamp"),
            "size": J.numeric_value(J.kind_of("size"), J.value_of("size")),
        },
    )
    fields_ok = (
        F.col("assetId").isNotNull()
        & F.col("price").isNotNull()
        & F.col("time_text").isNotNull()
        & F.col("size").isNotNull()
    )
    millis = instant_millis(F.col("time_text"))
    reason = (
        F.when(~F.col("is_object"), F.lit(MALFORMED_JSON))
        .when(~fields_ok, F.lit(BAD_FIELD))
        .when(millis.isNull(), F.lit(BAD_TIMESTAMP))
    )
    return J.evaluate_once(
        typed,
        [*values.columns, "assetId", "price", "time_text", "size"],
        {"millis": millis, "reason": reason},
    )


def decode_messages(records: DataFrame) -> DataFrame:
    """Typed trades of every record that decodes, timestamp text unchecked.

    One row per topic position: topic, partition, offset, assetId, price,
    timestamp (text), size.
    """
    facts = message_facts(records)
    decoded = facts.where(F.col("reason").isNull() | (F.col("reason") == BAD_TIMESTAMP))
    return decoded.select(
        *POSITION, "assetId", "price", F.col("time_text").alias("timestamp"), "size"
    ).dropDuplicates(POSITION)


def topic_rejects(facts: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per rejected topic position: position, stage, reason, raw value text and ``carry``."""
    return (
        facts.where(F.col("reason").isNotNull())
        .select(*POSITION, F.lit(INGEST_STAGE).alias("stage"), "reason", F.col("value").alias("raw"), *carry)
        .dropDuplicates(POSITION)
    )


def quarantined_records(facts: DataFrame) -> DataFrame:
    """``topic_rejects`` with the broker append time, which a later replay needs to order its puts."""
    appended = facts.select(*facts.columns, F.col("timestamp").alias("appended_at"))
    return topic_rejects(appended, carry=("appended_at",))


def replayed_records(rejects: DataFrame) -> DataFrame:
    """Quarantined records as topic records again."""
    return rejects.select(*POSITION, F.col("appended_at").alias("timestamp"), F.col("raw").alias("value"))


def recovered_trades(facts: DataFrame) -> DataFrame:
    """Records rejected only for their time text that name a certain instant in another spelling.

    They become accepted facts with that instant; the time text, which is part
    of the row key, stays as received.
    """
    millis = loose_instant_millis(F.col("time_text"))
    late = facts.where(F.col("reason") == BAD_TIMESTAMP).withColumn("millis", millis)
    return late.where(F.col("millis").isNotNull()).withColumn("reason", F.lit(None).cast("string"))


def accepted_puts(facts: DataFrame) -> DataFrame:
    """Accepted records as puts into the trade store (store log columns).

    seq is the offset; ``arrived_at`` and ``source_partition`` carry the broker
    append time and partition, which order puts ahead of the offset.  Copies of
    one position are kept: they are identical puts and change no current row.
    """
    accepted = facts.where(F.col("reason").isNull())
    return accepted.select(
        F.col("offset").alias("seq"),
        row_key(F.col("assetId"), F.col("time_text")).alias("row_key"),
        F.col("assetId").alias("symbol"),
        "price",
        F.col("millis").alias("timestamp"),
        "size",
        utc_date(F.col("millis")).alias("trade_date"),
        F.col("timestamp").alias("arrived_at"),
        F.col("partition").alias("source_partition"),
        F.lit(None).cast("bigint").alias("ingest_batch"),
        F.lit(None).cast("bigint").alias("write_id"),
    )


def lateness_profile(facts: DataFrame, threshold_ms: int = 60_000) -> DataFrame:
    """Per asset text: accepted records, those lagging beyond ``threshold_ms``, and the largest lag.

    lag = broker append time floored to ms minus exchange time in ms (may be
    negative).  Copies of a position count once: they are dropped on the
    narrow (position, asset, lag) projection before the per-asset aggregate,
    whose partial aggregation keeps a hot asset from landing on one task.
    """
    lag = F.unix_millis(F.col("timestamp")) - F.col("millis")
    per_record = (
        facts.where(F.col("reason").isNull())
        .select(*POSITION, "assetId", lag.alias("lag_ms"))
        .dropDuplicates(POSITION)
    )
    return per_record.groupBy("assetId").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lag_ms") > F.lit(threshold_ms), 1)).alias("late_records"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
