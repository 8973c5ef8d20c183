"""Continuous versions of the feed, ingest and report jobs.

Each job is a Structured Streaming query with its own checkpoint.  Every
micro-batch runs the same batch operators as the backfills through
``foreachBatch``:

* feed stage: landed frame files -> topic records + feed rejects
* ingest stage: topic records -> store puts + ingest rejects
* live report (``live_report``): ingest, then the report figures, updated
  incrementally from the row keys each batch touches

No stage keeps streaming state and none uses a watermark on exchange time, so
a record is never too late (the store resolves order on read).  Replays are
harmless: a replayed feed batch writes records at the same topic positions
(offset = frame seq), a replayed ingest batch appends identical puts, and all
readers count one row per position or per row key.  A restart resumes from
the checkpoint and reads only files or offsets not yet processed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.operators.topic import DEFAULT_MESSAGE_KEY
from tradeflow.plans.feed_to_topic import classified_for_publishing, publish_batch
from tradeflow.plans.ingest import ingest_records
from tradeflow.sources.store import TradeStore
from tradeflow.sources.topic import Topic

# The ingest trigger interval of the deployed pipeline.
DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


def _start(stream: DataFrame, write_batch, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    if name:
        writer = writer.queryName(name)
    return writer.start()


# Published seqs are indexed in blocks of this many consecutive seqs.
SEQ_BLOCK = 1_000_000


def _seq_block(seq: Column) -> Column:
    return F.floor(seq / F.lit(SEQ_BLOCK)).cast("bigint")


def unpublished(batch: DataFrame, index_path: str) -> DataFrame:
    """Rows of ``batch`` whose seq is not in the published-seq index.

    Only the index blocks that the batch's seqs fall in are read: the blocks
    are a partition column and the batch's few block numbers prune the scan.
    """
    spark = batch.sparkSession
    index = spark.read.schema("seq BIGINT, seq_block BIGINT").parquet(index_path)
    blocks = batch.select(_seq_block(F.col("seq")).alias("seq_block")).distinct()
    seen = index.join(blocks, "seq_block", "left_semi").select("seq")
    return batch.join(seen, "seq", "left_anti")


def record_published(published: DataFrame, index_path: str) -> None:
    """Append the seqs of published messages to the index, partitioned by block."""
    published.select("seq", _seq_block(F.col("seq")).alias("seq_block")).write.mode("append").partitionBy(
        "seq_block"
    ).parquet(index_path)


def start_feed_to_topic(
    frames: DataFrame,
    subscriptions: DataFrame,
    topic: Topic,
    rejects_path: str,
    checkpoint: str,
    key: str = DEFAULT_MESSAGE_KEY,
    trigger: dict | None = None,
    published_index: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Publish landed frames continuously.

    ``frames`` is a streaming DataFrame (``read_feed(..., streaming=True)``);
    ``subscriptions`` is read once per run and kept for the run.  For an
    offline topic a frame's seq is its offset, so copies of a frame land on one
    position.  A Kafka broker assigns fresh offsets instead, and a copy
    published later could overtake a newer trade of the same row key; with
    ``published_index`` (a folder) every batch skips frames whose seq was
    already published, however late the copy lands, and records what it
    published.  No frame is dropped for arriving late.
    """
    subs = subscriptions.persist(StorageLevel.MEMORY_AND_DISK)
    classified = classified_for_publishing(frames, subs)
    if published_index:
        spark = frames.sparkSession
        spark.createDataFrame([], "seq BIGINT, seq_block BIGINT").write.mode("ignore").partitionBy(
            "seq_block"
        ).parquet(published_index)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = unpublished(batch, published_index) if published_index else batch
        kept = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            publish_batch(kept, topic, rejects_path, key)
            if published_index:
                record_published(kept.where("published").select("seq").distinct(), published_index)
        finally:
            kept.unpersist()

    return _start(classified, write_batch, checkpoint, trigger, name)


def start_ingest(
    records: DataFrame,
    store: TradeStore,
    rejects_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    by_offset: bool = False,
) -> StreamingQuery:
    """Upsert topic records into ``store`` every micro-batch (default every 5 seconds).

    ``by_offset``: the greatest offset of a row key wins, whenever it was appended.
    """
    store.ensure()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_records(batch, store, rejects_path, batch_id, by_offset)

    return _start(records, write_batch, checkpoint, trigger, name)
