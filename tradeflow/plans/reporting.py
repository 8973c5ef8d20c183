"""Reporting jobs: SQL over current trade rows, the catalog report, the cell-dump report."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators.cells import import_cells
from tradeflow.operators.latest import current_trades
from tradeflow.operators.reports import report_figures
from tradeflow.sources.catalog import DEFAULT_DATABASE, DEFAULT_TABLE, LogLayout, STORE_LOG, catalog_avg_price, publish_table

DEFAULT_VIEW = "trades"

# The reporting job's two figures over the published view of current rows.
TRADE_REPORT_SQL = "SELECT AVG(price) AS avg_price, SUM(size) AS total_size FROM {view}"


def register_trades_view(current: DataFrame, view: str = DEFAULT_VIEW) -> str:
    """Expose current rows as temp view ``view`` (assetId = row key, price, timestamp, size)."""
    current_trades(current).createOrReplaceTempView(view)
    return view


def sql_over_trades(spark: SparkSession, current: DataFrame, query: str, view: str = DEFAULT_VIEW) -> DataFrame:
    """Run user SQL against current rows registered as ``view``."""
    register_trades_view(current, view)
    return spark.sql(query)


def trade_report(spark: SparkSession, current: DataFrame, view: str | None = None) -> DataFrame:
    """avg_price and total_size over current rows, as SQL over a view of them.

    Without a view name a unique one is used, so concurrent reports in one
    session do not replace each other's view.
    """
    name = view or f"trades_{uuid.uuid4().hex}"
    register_trades_view(current, name)
    return spark.sql(TRADE_REPORT_SQL.format(view=name))


def catalog_report(
    spark: SparkSession,
    log_path: str,
    database: str = DEFAULT_DATABASE,
    name: str = DEFAULT_TABLE,
    database_location: str | None = None,
    layout: LogLayout = STORE_LOG,
) -> DataFrame:
    """Publish a put log under ``database.name`` without copying it; avg_price through the published table."""
    publish_table(spark, log_path, database, name, database_location, layout)
    return catalog_avg_price(spark, database, name)


def cells_to_report(cells: DataFrame) -> DataFrame:
    """avg_price and total_size over rows imported from a cell dump."""
    return report_figures(import_cells(cells))
