"""Feed stage job: landed frames to trade messages on the topic, rejects to a table.

One pass parses every frame; the classified rows are persisted (the wide
frame text only for rejects) so that publishing and reporting rejects do not
parse the feed twice.  If an executor is lost the missing cached blocks are
recomputed from the landed files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.feed import classify_frames, feed_rejects, published_trades
from tradeflow.operators.topic import DEFAULT_MESSAGE_KEY, encode_messages, message_facts, BAD_TIMESTAMP
from tradeflow.sources.topic import Topic, read_topic, write_topic

CLASSIFIED_COLUMNS = ["seq", "symbol_id", "price", "time_exchange", "size", "reason", "published"]


@dataclass(frozen=True)
class FeedStageOutput:
    """Where one run of the feed stage wrote: the topic and the rejects folder."""

    topic: Topic
    rejects_path: str


def classified_for_publishing(frames: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Classified frames narrowed to what publishing and rejects need.

    Out-of-scope frames are dropped here; the raw text is kept only on rejected rows.
    """
    classified = classify_frames(frames, subscriptions)
    return classified.where(F.col("published") | F.col("reason").isNotNull()).select(
        *CLASSIFIED_COLUMNS, F.when(F.col("reason").isNotNull(), F.col("frame")).alias("frame")
    )


def publish_batch(classified: DataFrame, topic: Topic, rejects_path: str, key: str) -> None:
    """Write one classified batch: messages to the topic, rejects appended to ``rejects_path``."""
    messages = encode_messages(published_trades(classified), key, by_row_key=topic.keyed_by_row)
    write_topic(messages, topic)
    feed_rejects(classified).write.mode("append").parquet(rejects_path)


def run_feed_to_topic(
    frames: DataFrame,
    subscriptions: DataFrame,
    topic: Topic,
    rejects_path: str,
    key: str = DEFAULT_MESSAGE_KEY,
) -> FeedStageOutput:
    """Classify landed frames once, publish the in-scope trades and write the rejects."""
    classified = classified_for_publishing(frames, subscriptions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_batch(classified, topic, rejects_path, key)
    finally:
        classified.unpersist()
    return FeedStageOutput(topic, rejects_path)


def read_published(spark, topic: Topic) -> DataFrame:
    """Messages on the topic as trades: seq (the offset), key text, assetId, price, timestamp text, size.

    One row per topic position, so a batch that was written again after a
    failure counts once.
    """
    facts = message_facts(read_topic(spark, topic), carry=("key",))
    decoded = facts.where(F.col("reason").isNull() | (F.col("reason") == BAD_TIMESTAMP))
    return decoded.select(
        F.col("offset").alias("seq"),
        F.col("key").cast("string").alias("key"),
        "assetId",
        "price",
        F.col("time_text").alias("timestamp"),
        "size",
        "topic",
        "partition",
    ).dropDuplicates(["topic", "partition", "seq"]).drop("topic", "partition")
