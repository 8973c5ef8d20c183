"""Accounts of the records taken from a topic, per partition.

A record is known by its offset, and offsets are kept as bitmaps: one bit each,
in blocks of 32,768.  Merging bitmaps counts a record once however often it was
read, so batch cuts, replays and restarts can't change the figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = ["topic", "partition", "block", "accepted"]


def offset_bitmaps(facts: DataFrame) -> DataFrame:
    """The offsets of one batch of record facts, accepted and rejected ones apart."""
    return facts.groupBy(
        "topic",
        "partition",
        F.bitmap_bucket_number("offset").alias("block"),
        F.col("reason").isNull().alias("accepted"),
    ).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("offsets"),
        F.max("offset").alias("last_offset"),
    )


def partition_accounts(bitmaps: DataFrame) -> DataFrame:
    """Per topic and partition: distinct records, the last offset, accepted and rejected records."""
    merged = bitmaps.groupBy(*BLOCK).agg(
        F.bitmap_count(F.bitmap_or_agg("offsets")).alias("records"), F.max("last_offset").alias("last_offset")
    )
    records, accepted = F.col("records"), F.col("accepted")
    return merged.groupBy("topic", "partition").agg(
        F.sum(records).alias("records"),
        F.max("last_offset").alias("last_offset"),
        F.sum(F.when(accepted, records).otherwise(0)).alias("accepted"),
        F.sum(F.when(~accepted, records).otherwise(0)).alias("rejected"),
    )
