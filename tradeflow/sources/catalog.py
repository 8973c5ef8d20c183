"""Publishing the trade table in the Spark catalog.

A put log, the store's own or one given as plain files, is registered where it
lies as an external Parquet table, and the published name is a view that resolves last-write-wins, with the columns
``asset_id`` (the whole row key), ``price``, ``timestamp`` (epoch ms) and
``size``.  Dropping an old definition never deletes data: the log table is
external and the published name is a view.  Publishing is safe to repeat.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradeflow.operators.latest import LOG_ORDER, STORE_ORDER
from tradeflow.schemas import STORE_LOG_SCHEMA, TRADE_LOG_SCHEMA

DEFAULT_DATABASE = "market_data"
DEFAULT_TABLE = "trade_prices"


@dataclass(frozen=True)
class LogLayout:
    """Columns of a put log, what orders its puts, and whether its folders are trade dates."""

    schema: T.StructType
    order: tuple[str, ...]
    by_date: bool


STORE_LOG = LogLayout(STORE_LOG_SCHEMA, STORE_ORDER, by_date=True)
PLAIN_LOG = LogLayout(TRADE_LOG_SCHEMA, LOG_ORDER, by_date=False)


@dataclass(frozen=True)
class Published:
    """A published table, the database's table list and the table's description."""

    table: DataFrame
    tables: DataFrame
    description: DataFrame


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """A string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _log_table(database: str, name: str) -> str:
    return f"{_quote(database)}.{_quote(name + '_puts')}"


def drop_definition(spark: SparkSession, database: str, name: str) -> None:
    """Drop a table or view definition of that name; external data stays on disk.

    A managed table would lose its files with its definition, so it is refused.
    """
    qualified = f"{_quote(database)}.{_quote(name)}"
    if not spark.catalog.tableExists(f"{database}.{name}"):
        return
    table = spark.catalog.getTable(f"{database}.{name}")
    if (table.tableType or "").upper() == "MANAGED":
        raise ValueError(f"{database}.{name} is a managed table; dropping it would delete its data")
    if (table.tableType or "").upper() == "VIEW":
        spark.sql(f"DROP VIEW IF EXISTS {qualified}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")


def column_list(schema: T.StructType) -> str:
    """The columns of a schema as ``CREATE TABLE`` takes them."""
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString().upper()}" for f in schema)


def ensure_table(spark: SparkSession, table: str, log_path: str, layout: LogLayout = STORE_LOG) -> None:
    """Register the put log at ``log_path`` as external table ``table`` if it is not there yet.

    An existing definition and its data are left alone; new partitions on disk
    are picked up.
    """
    partitions = "PARTITIONED BY (trade_date) " if layout.by_date else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({column_list(layout.schema)}) USING parquet "
        f"{partitions}LOCATION {sql_text(log_path)}"
    )
    if layout.by_date:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def publish_table(
    spark: SparkSession,
    log_path: str,
    database: str = DEFAULT_DATABASE,
    name: str = DEFAULT_TABLE,
    database_location: str | None = None,
    layout: LogLayout = STORE_LOG,
) -> Published:
    """Create and select the database, publish ``name`` over the put log at ``log_path``.

    ``database_location`` places a new database's folder (default: under the
    session's warehouse folder).

    Steps: ``CREATE DATABASE IF NOT EXISTS``; ``USE``; drop any old definition
    of ``name`` and of its log table (external, so files survive); register
    the log as an external table over the files where they are; publish ``name`` as a last-write-wins view; list and describe.
    """
    db = _quote(database)
    where = f" LOCATION {sql_text(database_location)}" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{where}")
    spark.sql(f"USE {db}")
    drop_definition(spark, database, name)
    drop_definition(spark, database, name + "_puts")
    log_table = _log_table(database, name)
    ensure_table(spark, log_table, log_path, layout)
    order = layout.order[0] if len(layout.order) == 1 else f"struct({', '.join(layout.order)})"
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW {db}.{_quote(name)} AS
        SELECT row_key AS asset_id,
               max_by(price, {order}) AS price,
               max_by(timestamp, {order}) AS timestamp,
               max_by(size, {order}) AS size
        FROM {log_table}
        GROUP BY row_key
        """
    )
    tables = spark.sql(f"SHOW TABLES IN {db}")
    description = spark.sql(f"DESCRIBE TABLE {db}.{_quote(name)}")
    return Published(spark.table(f"{db}.{_quote(name)}"), tables, description)


def refresh_published(spark: SparkSession, database: str = DEFAULT_DATABASE, name: str = DEFAULT_TABLE) -> None:
    """Make rows appended after publishing visible: pick up new partitions and files."""
    log_table = _log_table(database, name)
    if any(column.isPartition for column in spark.catalog.listColumns(log_table)):
        spark.sql(f"ALTER TABLE {log_table} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {log_table}")


def catalog_avg_price(spark: SparkSession, database: str = DEFAULT_DATABASE, name: str = DEFAULT_TABLE) -> DataFrame:
    """``SELECT avg(price) AS avg_price`` over the published table."""
    return spark.sql(f"SELECT avg(price) AS avg_price FROM {_quote(database)}.{_quote(name)}")
