"""Ingest stage job: topic records into the trade store, rejects to a table.

Each record value is parsed once; the parsed facts are persisted while the
accepted puts are appended to the store and the rejects are written.  The
store resolves last-write-wins on read, so ingesting the same records again
leaves the current rows unchanged, and rejects are read distinct per topic
position.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.accounts import offset_bitmaps
from tradeflow.operators.topic import (
    BAD_TIMESTAMP,
    POSITION,
    accepted_puts,
    message_facts,
    quarantined_records,
    recovered_trades,
    replayed_records,
)
from tradeflow.sources.rejects import read_topic_rejects
from tradeflow.sources.store import TradeStore


def ingest_records(
    records: DataFrame,
    store: TradeStore,
    rejects_path: str,
    batch_id: int | None = None,
    by_offset: bool = False,
    accounts_path: str | None = None,
) -> None:
    """Validate topic records, append accepted puts to ``store`` and rejects to ``rejects_path``.

    ``batch_id`` tags the puts with the streaming micro-batch that wrote them.
    ``by_offset`` orders them by offset alone, for topics whose offsets are the
    frames' own sequence: when a frame was published then does not matter.
    ``accounts_path`` collects which offsets were taken, last of all.
    """
    facts = message_facts(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        puts = tag_batch(accepted_puts(facts), batch_id)
        if by_offset:
            unordered = {name: F.lit(None).cast(puts.schema[name].dataType) for name in ("arrived_at", "source_partition")}
            puts = puts.withColumns(unordered)
        store.append(puts)
        quarantined_records(facts).write.mode("append").parquet(rejects_path)
        if accounts_path:
            offset_bitmaps(facts).coalesce(1).write.mode("append").parquet(accounts_path)
    finally:
        facts.unpersist()


def tag_batch(puts: DataFrame, batch_id: int | None) -> DataFrame:
    """Puts with ``ingest_batch`` set to ``batch_id`` (NULL for batch runs)."""
    return puts.withColumn("ingest_batch", F.lit(batch_id).cast("bigint"))


def ingest_topic_batch(records: DataFrame, store: TradeStore, rejects_path: str) -> DataFrame:
    """Backfill a whole dump of topic records; return the store's current rows."""
    store.ensure()
    ingest_records(records, store, rejects_path)
    return store.current()


def recover_time_rejects(store: TradeStore, rejects_path: str) -> DataFrame:
    """Store the trades that the ingest rejected only for how their time was written; return them.

    One row per topic position: topic, partition, offset, assetId, price,
    timestamp (epoch ms), size.  The rejects stay where they are.  Replaying
    them again appends the same puts, which change no current row.
    """
    rejects = read_topic_rejects(store.spark, rejects_path)
    recovered = recovered_trades(message_facts(replayed_records(rejects.where(F.col("reason") == BAD_TIMESTAMP))))
    store.append(accepted_puts(recovered))
    return recovered.select(*POSITION, "assetId", "price", F.col("millis").alias("timestamp"), "size")
