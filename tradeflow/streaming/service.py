"""The standing ingest service: takes new topic records every few seconds until told to stop.

Each round is a run of the ingest stream over everything that landed since the
last one, and ends by itself.  A stop request is looked at between rounds only,
so a running micro-batch always finishes and is committed.  A restart goes on
after the last offset in the checkpoint; so does a start after a crash, which
repeats the interrupted micro-batch without a trace in the figures.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators.accounts import partition_accounts
from tradeflow.plans.ingest import ingest_records
from tradeflow.schemas import OFFSET_BITMAP_SCHEMA
from tradeflow.sources.store import TradeStore
from tradeflow.sources.topic import Topic, read_topic

INTERVAL_SECONDS = 5.0
POLL_SECONDS = 0.5


@dataclass
class IngestService:
    """One deployment of the service; everything it writes lies below ``root``."""

    spark: SparkSession
    topic: Topic
    root: str
    max_files_per_trigger: int | None = None
    rounds: int = 0

    def __post_init__(self) -> None:
        self.store = TradeStore(self.spark, f"{self.root}/store").ensure()
        self.rejects_path = f"{self.root}/rejects"
        self.accounts_path = f"{self.root}/accounts"
        self.spark.createDataFrame([], OFFSET_BITMAP_SCHEMA).write.mode("ignore").parquet(self.accounts_path)

    def take_new_records(self) -> None:
        """Ingest everything that landed since the last round, in one or more micro-batches."""
        records = read_topic(self.spark, self.topic, streaming=True, max_files_per_trigger=self.max_files_per_trigger)

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            ingest_records(batch, self.store, self.rejects_path, batch_id, accounts_path=self.accounts_path)

        writer = records.writeStream.foreachBatch(write_batch).trigger(availableNow=True)
        writer.option("checkpointLocation", f"{self.root}/checkpoint").start().awaitTermination()
        self.rounds += 1

    def run(self, stop_requested: Callable[[], bool], interval: float = INTERVAL_SECONDS) -> None:
        """Start a round every ``interval`` seconds until ``stop_requested``, also while nothing arrives."""
        while not stop_requested():
            due = time.monotonic() + interval
            self.take_new_records()
            while not stop_requested() and (left := due - time.monotonic()) > 0:
                time.sleep(min(left, POLL_SECONDS))

    def accounts(self) -> DataFrame:
        """Per topic and partition: records, last_offset, accepted, rejected, over all rounds and runs."""
        return partition_accounts(self.spark.read.schema(OFFSET_BITMAP_SCHEMA).parquet(self.accounts_path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark can read."""
    try:
        spark.read.text(path)
    except AnalysisException:
        return False
    return True
