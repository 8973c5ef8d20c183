"""Compaction: the put log to a snapshot table of current rows.

Readers of the snapshot skip the per-key aggregate that the log needs.  Each
run writes a new version folder and, when a name is given, points that catalog
table to it in one step, so readers see either the old or the new snapshot,
never a mix; older versions are left for a retention policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.schemas import TRADE_LOG_SCHEMA
from tradeflow.sources.catalog import column_list, drop_definition, sql_text
from tradeflow.sources.store import PARTITION_COLUMN, current_rows, read_snapshot, write_snapshot

# Where Spark keeps a table's partitions: in the catalog, each with a place of
# its own, or as the folders that the table's location holds.
PARTITIONS_IN_CATALOG = "spark.sql.hive.manageFilesourcePartitions"


def point_table(spark: SparkSession, database: str, name: str, version: str) -> None:
    """Make ``database.name`` an external table over one snapshot version, partitioned by trade date.

    Its partitions are the version's folders, so one change of location
    replaces them all.  A view of that name is replaced by the table; a managed
    table is refused, since its data would be lost.
    """
    table = f"`{database}`.`{name}`"
    exists = spark.catalog.tableExists(f"{database}.{name}")
    if exists and spark.catalog.getTable(f"{database}.{name}").tableType == "EXTERNAL":
        spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_text(version)}")
    else:
        drop_definition(spark, database, name)
        before = spark.conf.get(PARTITIONS_IN_CATALOG)
        spark.conf.set(PARTITIONS_IN_CATALOG, "false")
        try:
            spark.sql(
                f"CREATE TABLE {table} ({column_list(TRADE_LOG_SCHEMA)}) USING parquet "
                f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION {sql_text(version)}"
            )
        finally:
            spark.conf.set(PARTITIONS_IN_CATALOG, before)
    spark.sql(f"REFRESH TABLE {table}")


def snapshot_current(
    spark: SparkSession,
    trade_log: DataFrame,
    root: str,
    table: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write current rows of ``trade_log`` under ``root``; return the new snapshot's rows.

    ``table`` lies in ``database``, or in the current one.
    """
    version = write_snapshot(current_rows(trade_log), root)
    if table:
        point_table(spark, database or spark.catalog.currentDatabase(), table, version)
    return read_snapshot(spark, version)
