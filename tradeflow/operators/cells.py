"""Cell layout of the keyed store: export current rows, import a cell dump.

The store holds one row key with three 8-byte cells in family ``price-info``:
``price`` and ``size`` as big-endian IEEE doubles, ``timestamp`` as a
big-endian signed long.  A dump may also carry other families and qualifiers
and several versions per cell; the newest version of each mapped cell wins,
even when a later put wrote other qualifiers only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.cellbytes import CELL_WIDTH, cell_to_double, cell_to_long, double_to_cell, long_to_cell
from tradeflow.functions.instants import utc_date

FAMILY = "price-info"
QUALIFIERS = ("price", "timestamp", "size")

MISSING_CELL = "missing_cell"
BAD_CELL_LENGTH = "bad_cell_length"
NO_SYMBOL = "no_symbol"
BAD_TIMESTAMP = "bad_timestamp"

# Epoch milliseconds of the first and last moment of the years 1 to 9999.
DATED_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)


def export_cells(current: DataFrame) -> DataFrame:
    """Current rows (row_key, price, timestamp, size) to three cells per row key."""
    cells = F.array(
        F.struct(F.lit("price").alias("qualifier"), double_to_cell(F.col("price")).alias("value")),
        F.struct(F.lit("timestamp").alias("qualifier"), long_to_cell(F.col("timestamp")).alias("value")),
        F.struct(F.lit("size").alias("qualifier"), double_to_cell(F.col("size")).alias("value")),
    )
    return current.select("row_key", F.inline(cells)).select(
        "row_key", F.lit(FAMILY).alias("family"), "qualifier", "value"
    )


def newest_cells(cells: DataFrame) -> DataFrame:
    """Per row key of a dump, the newest bytes of the cells price, timestamp and size (NULL without one).

    One aggregate per key, combined partially before the shuffle.
    """
    mapped = (F.col("family") == FAMILY) & F.col("qualifier").isin(*QUALIFIERS)

    def newest(q: str):
        pick = mapped & (F.col("qualifier") == q)
        return F.max_by(F.when(pick, F.col("value")), F.when(pick, F.col("version"))).alias(q)

    return cells.groupBy("row_key").agg(*[newest(q) for q in QUALIFIERS])


def import_cells(cells: DataFrame) -> DataFrame:
    """A cell dump to typed rows: assetId (the row key), price, timestamp, size.

    Every distinct row key gives one row.  Per mapped qualifier, the cell with
    the greatest version supplies the bytes; a missing cell, or one that is not
    8 bytes long, is NULL.
    """
    return newest_cells(cells).select(
        F.col("row_key").alias("assetId"),
        cell_to_double(F.col("price")).alias("price"),
        cell_to_long(F.col("timestamp")).alias("timestamp"),
        cell_to_double(F.col("size")).alias("size"),
    )


def classify_dumped_rows(cells: DataFrame) -> DataFrame:
    """Row keys of a dump as trade rows, each with the reason why it is incomplete or NULL.

    The symbol is the key's text before its last underscore, the trade date the
    UTC date of the timestamp.  Reasons, first match wins: ``missing_cell``,
    ``bad_cell_length``, ``no_symbol`` (no underscore in the key) and
    ``bad_timestamp`` (outside the years 1 to 9999, which dates can't hold).
    """
    cell = [F.col(q) for q in QUALIFIERS]
    millis = cell_to_long(F.col("timestamp"))
    dated = millis.between(*DATED_MILLIS)
    reason = (
        F.when(F.greatest(*[c.isNull() for c in cell]), F.lit(MISSING_CELL))
        .when(F.greatest(*[F.octet_length(c) != CELL_WIDTH for c in cell]), F.lit(BAD_CELL_LENGTH))
        .when(~F.contains("row_key", F.lit("_")), F.lit(NO_SYMBOL))
        .when(~dated, F.lit(BAD_TIMESTAMP))
    )
    time_text = F.substring_index("row_key", "_", -1)
    return newest_cells(cells).select(
        "row_key",
        F.left("row_key", F.char_length("row_key") - F.char_length(time_text) - 1).alias("symbol"),
        cell_to_double(F.col("price")).alias("price"),
        millis.alias("timestamp"),
        cell_to_double(F.col("size")).alias("size"),
        utc_date(F.when(dated, millis)).alias("trade_date"),
        reason.alias("reason"),
    )
