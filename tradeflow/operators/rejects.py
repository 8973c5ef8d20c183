"""Data-quality summary of what both stages set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.feed import FEED_STAGE, feed_rejects
from tradeflow.operators.topic import INGEST_STAGE, topic_rejects


def rejected_records(classified: DataFrame, stage: str) -> DataFrame:
    """Records a stage drops, one row each with its reason.

    ``stage`` ``feed`` takes classified frames (``classify_frames``) and gives
    (seq, stage, reason, raw); ``ingest`` takes record facts
    (``message_facts``) and gives (topic, partition, offset, stage, reason, raw).
    """
    if stage == FEED_STAGE:
        return feed_rejects(classified)
    if stage == INGEST_STAGE:
        return topic_rejects(classified)
    raise ValueError(f"unknown stage {stage!r}; expected {FEED_STAGE!r} or {INGEST_STAGE!r}")


def reject_counts(*rejects: DataFrame) -> DataFrame:
    """Rejects per (stage, reason), from per-record reject tables of any stage.

    Each input already holds one row per rejected record, so a count is the
    number of distinct records; the grouped count combines partially before
    its small shuffle.
    """
    union = None
    for frame in rejects:
        part = frame.select("stage", "reason")
        union = part if union is None else union.unionByName(part)
    return union.groupBy("stage", "reason").agg(F.count(F.lit(1)).alias("rejects"))
