"""The trade store: an append-only put log with a last-write-wins view.

A keyed store overwrites a row in place; on files that becomes a log of puts
(Parquet, partitioned by the UTC ``trade_date``) and a view that keeps the
latest put per row key.  Appending is the only write, so a replayed batch is
harmless: its puts carry the same arrival order as the first time and the
view resolves them to the same rows, with no ``MERGE`` and no streaming state.

Every append is stamped with an increasing ``write_id``.  ``compact`` writes
the current rows of all appends up to a cut into a snapshot folder and
records it in a small manifest; ``current`` then reads the newest snapshot
and merges only the appends after its cut (the tail): snapshot rows whose key
the tail does not touch are taken as they are, and the touched keys are
resolved over their snapshot row plus the tail.  The tail is small between
compactions, so this is a broadcast join and a small aggregate instead of a
shuffle of the whole log.  Compaction assumes one writer per store (appends
and compactions from one job), so write ids increase in commit order.

Snapshots of a seven-column put log for other readers are written with
``write_snapshot``: a fresh folder per run, never deleting earlier files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators.latest import STORE_ORDER, current_trades, latest_per_key
from tradeflow.schemas import SNAPSHOT_MANIFEST_SCHEMA, STORE_LOG_SCHEMA, TRADE_LOG_SCHEMA

LOG_COLUMNS = STORE_LOG_SCHEMA.names
PARTITION_COLUMN = "trade_date"


def as_store_puts(trade_log: DataFrame) -> DataFrame:
    """A put log with the seven trade-log columns, in store layout (no broker order)."""
    return trade_log.select(
        *TRADE_LOG_SCHEMA.names,
        F.lit(None).cast("timestamp").alias("arrived_at"),
        F.lit(None).cast("int").alias("source_partition"),
        F.lit(None).cast("bigint").alias("ingest_batch"),
        F.lit(None).cast("bigint").alias("write_id"),
    )


def by_date(rows: DataFrame) -> DataFrame:
    """Bring each trade date's rows together before a partitioned write; a large date still splits."""
    return rows.hint("rebalance", PARTITION_COLUMN)


class TradeStore:
    """The put log under ``path`` and the current rows derived from it.

    ``earlier`` are puts (store log columns) of an older log that stays where
    it is: they are read along with the store's own and never copied.
    """

    _last_write_id = 0

    def __init__(self, spark: SparkSession, path: str, earlier: DataFrame | None = None):
        self.spark = spark
        self.earlier = earlier
        self.path = path.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    @property
    def manifest_path(self) -> str:
        return f"{self.path}/snapshots/manifest"

    def ensure(self) -> "TradeStore":
        """Create an empty log and manifest if absent; existing ones are left untouched."""
        empty = self.spark.createDataFrame([], STORE_LOG_SCHEMA)
        empty.write.mode("ignore").partitionBy(PARTITION_COLUMN).parquet(self.log_path)
        self.spark.createDataFrame([], SNAPSHOT_MANIFEST_SCHEMA).write.mode("ignore").parquet(self.manifest_path)
        return self

    @classmethod
    def _next_write_id(cls) -> int:
        now = time.time_ns() // 1_000_000
        cls._last_write_id = max(now, cls._last_write_id + 1)
        return cls._last_write_id

    def append(self, puts: DataFrame) -> None:
        """Append puts (store log columns) as one write.  A later arrival wins when read back."""
        stamped = puts.withColumn("write_id", F.lit(self._next_write_id()).cast("bigint"))
        by_date(stamped.select(*LOG_COLUMNS)).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(self.log_path)

    def log(self) -> DataFrame:
        """Every put ever appended, copies included."""
        own = self.spark.read.schema(STORE_LOG_SCHEMA).parquet(self.log_path).select(*LOG_COLUMNS)
        return own if self.earlier is None else own.unionByName(self.earlier.select(*LOG_COLUMNS))

    def insert_absent(self, puts: DataFrame) -> None:
        """Append those puts whose row key the store doesn't have yet; rows already there stay as they are."""
        self.append(puts.join(self.log().select("row_key").distinct(), "row_key", "left_anti"))

    def _appended_after(self, cut: int) -> DataFrame:
        # A plain comparison reaches the Parquet reader, which skips files of older writes by
        # their statistics; puts without a write id are older than any cut.
        return self.log().where(F.col("write_id") > F.lit(cut))

    def latest_snapshot(self) -> tuple[int, str] | None:
        """(cut, folder) of the newest compaction, or None before the first one."""
        try:
            manifest = self.spark.read.schema(SNAPSHOT_MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException:
            return None
        newest = manifest.orderBy(F.desc("cut"), F.desc("created_at")).select("cut", "version").first()
        return None if newest is None else (newest["cut"], newest["version"])

    def compact(self) -> str:
        """Write the current rows of every append so far as a snapshot; return its folder."""
        self.ensure()
        log = self.log()
        cut = log.agg(F.coalesce(F.max("write_id"), F.lit(-1))).first()[0]
        covered = log.where(F.col("write_id").isNull() | (F.col("write_id") <= F.lit(cut)))
        version = f"{self.path}/snapshots/version={uuid.uuid4().hex}"
        rows = latest_per_key(covered, order=STORE_ORDER).select(*LOG_COLUMNS)
        by_date(rows).write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(version)
        entry = self.spark.createDataFrame([(cut, version)], "cut BIGINT, version STRING")
        entry.withColumn("created_at", F.current_timestamp()).write.mode("append").parquet(self.manifest_path)
        return version

    def current(self) -> DataFrame:
        """One row per row key: the latest put by (arrival time, partition, seq).

        Before any compaction this aggregates the whole log; afterwards it
        merges the newest snapshot with the appends after its cut.
        """
        snapshot = self.latest_snapshot()
        if snapshot is None:
            return latest_per_key(self.log(), order=STORE_ORDER)
        cut, version = snapshot
        rows = self.spark.read.schema(STORE_LOG_SCHEMA).parquet(version).select(*LOG_COLUMNS)
        tail = self._appended_after(cut)
        touched = tail.select("row_key").distinct()
        untouched = rows.join(touched, "row_key", "left_anti")
        resolved = latest_per_key(
            rows.join(touched, "row_key", "left_semi").unionByName(tail), order=STORE_ORDER
        )
        return untouched.select(*LOG_COLUMNS).unionByName(resolved.select(*LOG_COLUMNS))


def upsert_trades(puts: DataFrame, store: TradeStore) -> None:
    """Write puts into the store; for each row key the latest arrival is the current row."""
    store.append(puts)


def scan_trades(store: TradeStore) -> DataFrame:
    """Every current row of the store: assetId (the whole row key), price, timestamp, size."""
    return current_trades(store.current())


def current_rows(trade_log: DataFrame) -> DataFrame:
    """Current rows of a seven-column put log: the greatest seq per row key."""
    return latest_per_key(trade_log.select(*TRADE_LOG_SCHEMA.names))


def write_snapshot(current: DataFrame, root: str) -> str:
    """Write current rows as a new snapshot version under ``root``; return its folder.

    Each call writes a fresh ``version=<id>`` folder partitioned by trade_date,
    so readers of an older version are never disturbed.
    """
    version = f"{root.rstrip('/')}/version={uuid.uuid4().hex}"
    by_date(current.select(*TRADE_LOG_SCHEMA.names)).write.mode("errorifexists").partitionBy(
        PARTITION_COLUMN
    ).parquet(version)
    return version


def read_snapshot(spark: SparkSession, version_path: str) -> DataFrame:
    """Rows of one snapshot version, in trade-log column order."""
    return spark.read.schema(TRADE_LOG_SCHEMA).parquet(version_path).select(*TRADE_LOG_SCHEMA.names)
