"""Landed feed frames and the feed subscription.

Frames captured from the market-data socket are landed as files with columns
``seq`` (arrival order), ``received_at`` (capture time) and ``frame`` (the text
exactly as received).  They are read with a declared schema, in batch for
backfills or as a file stream for the continuous job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.schemas import FEED_FRAME_SCHEMA, SUBSCRIPTION_SCHEMA


def read_feed(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed frames (seq, received_at, frame) from ``path``.

    With ``streaming=True`` the folder is read as a file stream: each new file
    is picked up once and the checkpoint of the consuming query records which
    files were processed.
    """
    if streaming:
        reader = spark.readStream.schema(FEED_FRAME_SCHEMA).format(file_format)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(path).select(*FEED_FRAME_SCHEMA.names)
    return spark.read.schema(FEED_FRAME_SCHEMA).format(file_format).load(path).select(*FEED_FRAME_SCHEMA.names)


def read_subscriptions(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Feed subscription entries (sub_id, kind, value, active, updated_at)."""
    return spark.read.schema(SUBSCRIPTION_SCHEMA).format(file_format).load(path)
