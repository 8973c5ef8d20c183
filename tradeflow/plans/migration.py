"""Migration: the old keyed store's cell dump into the trade table, beside the puts already there.

The whole dump is read and laid down as typed rows before anything else is
written.  So an unreadable or incomplete dump fails the job and never leaves a
part of itself in the trade table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators.cells import classify_dumped_rows
from tradeflow.schemas import CELL_SCHEMA, TRADE_LOG_SCHEMA
from tradeflow.sources.store import TradeStore, as_store_puts

# Migrated rows rank behind every put of the feed or the topic, whose seqs start at 0.
MIGRATED_SEQ = -1


def read_cell_dump(spark: SparkSession, path: str) -> DataFrame:
    """A cell dump, whole or not at all: missing and corrupt files are errors whatever the session allows."""
    strict = {"ignoreMissingFiles": "false", "ignoreCorruptFiles": "false"}
    return spark.read.schema(CELL_SCHEMA).options(**strict).parquet(path)


def migrate_cells(cells: DataFrame, store: TradeStore, staging: str, quarantine: str) -> DataFrame:
    """Load dumped rows whose key the store doesn't have yet; return the store's current rows.

    ``staging`` is a new folder for the typed rows of this run.  Incomplete rows
    are written to ``quarantine`` with a reason, each row key once: a second
    run adds nothing there or in the store.
    """
    spark = store.spark
    store.ensure()
    classify_dumped_rows(cells).write.parquet(staging)
    rows = spark.read.parquet(staging)
    complete = rows.where(F.col("reason").isNull()).withColumn("seq", F.lit(MIGRATED_SEQ).cast("bigint"))
    store.insert_absent(as_store_puts(complete.select(*TRADE_LOG_SCHEMA.names)))
    incomplete = rows.where(F.col("reason").isNotNull()).select("row_key", "reason")
    incomplete.limit(0).write.mode("ignore").parquet(quarantine)
    known = spark.read.schema(incomplete.schema).parquet(quarantine)
    incomplete.join(known, ["row_key", "reason"], "left_anti").write.mode("append").parquet(quarantine)
    return store.current()
