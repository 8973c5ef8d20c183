"""Declared schemas of every dataset the jobs read or write.

Nothing is inferred: each reader names its schema so that a malformed file
fails loudly instead of silently changing column types.
"""

from pyspark.sql import types as T

# Landed feed frames: arrival order, capture time and the frame text as received.
FEED_FRAME_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("frame", T.StringType(), True),
    ]
)

# Topic records, the subset of Spark's Kafka source columns the jobs use.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Feed subscription entries.
SUBSCRIPTION_SCHEMA = T.StructType(
    [
        T.StructField("sub_id", T.LongType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("value", T.StringType(), False),
        T.StructField("active", T.BooleanType(), False),
        T.StructField("updated_at", T.TimestampType(), False),
    ]
)

# The put log of the trade store: one row per put, later arrival wins per row key.
TRADE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("row_key", T.StringType(), False),
        T.StructField("symbol", T.StringType(), False),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("timestamp", T.LongType(), False),
        T.StructField("size", T.DoubleType(), True),
        T.StructField("trade_date", T.DateType(), False),
    ]
)

# Extra columns the store keeps: for puts that came from a topic, the broker
# append time and partition rank ahead of the offset (kept in ``seq``); for
# puts written by a streaming job, the micro-batch that wrote them; and the
# id of the append that wrote them, which tells compacted puts from newer ones.
STORE_LOG_SCHEMA = T.StructType(
    list(TRADE_LOG_SCHEMA.fields)
    + [
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("source_partition", T.IntegerType(), True),
        T.StructField("ingest_batch", T.LongType(), True),
        T.StructField("write_id", T.LongType(), True),
    ]
)

# Offsets taken from a topic, as bitmaps over blocks of offsets.
OFFSET_BITMAP_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("block", T.LongType(), True),
        T.StructField("accepted", T.BooleanType(), True),
        T.StructField("offsets", T.BinaryType(), True),
        T.StructField("last_offset", T.LongType(), True),
    ]
)

# One row per compaction of a store: the last append it covers and its folder.
SNAPSHOT_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("cut", T.LongType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

# A cell dump of the keyed store.
CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType(), False),
        T.StructField("family", T.StringType(), False),
        T.StructField("qualifier", T.StringType(), False),
        T.StructField("value", T.BinaryType(), False),
        T.StructField("version", T.LongType(), True),
    ]
)

# Records set aside by the feed stage, keyed by frame seq.
FEED_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("stage", T.StringType(), False),
        T.StructField("reason", T.StringType(), False),
        T.StructField("raw", T.StringType(), True),
    ]
)

# Records set aside by the ingest stage, keyed by topic position, with their broker append time.
TOPIC_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("stage", T.StringType(), False),
        T.StructField("reason", T.StringType(), False),
        T.StructField("raw", T.StringType(), True),
        T.StructField("appended_at", T.TimestampType(), True),
    ]
)
