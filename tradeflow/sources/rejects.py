"""Reading the rejects tables written by the feed and ingest stages.

Rejects are appended per batch, so a replayed batch can write a record's
reject twice; readers keep one row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.schemas import FEED_REJECT_SCHEMA, TOPIC_REJECT_SCHEMA


def read_feed_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Feed-stage rejects (seq, stage, reason, raw), one row per frame seq."""
    return spark.read.schema(FEED_REJECT_SCHEMA).parquet(path).dropDuplicates(["seq"])


def read_topic_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Ingest-stage rejects (topic, partition, offset, stage, reason, raw, appended_at), one row per position."""
    return spark.read.schema(TOPIC_REJECT_SCHEMA).parquet(path).dropDuplicates(["topic", "partition", "offset"])
