"""Last write wins: the current row of every row key in a put log.

The keyed store keeps one row per key and a later put replaces the earlier
one entirely.  Over an append-only log that is one aggregate per key:
``max_by(row, arrival order)``.  It plans as a partial aggregate before the
shuffle and a final one after, so even a key that received a third of all
puts is reduced on the map side instead of landing whole on one task.  Copies
of a put (same key, same arrival order) are identical, so they need no
separate de-duplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Arrival order of puts into the store: broker append time, then partition,
# then offset or frame sequence.  Logs without a broker (feed puts, a given
# put log) leave the first two NULL, which then orders by seq alone.
STORE_ORDER = ("arrived_at", "source_partition", "seq")
LOG_ORDER = ("seq",)


def latest_per_key(
    log: DataFrame,
    key: str = "row_key",
    order: Sequence[str] = LOG_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the put greatest in ``order``, with ``columns`` (default all).

    Ordered by one column, each column is an aggregate of its own: those that a
    report does not use are neither computed nor read.
    """
    keep = [c for c in (columns or log.columns) if c != key]
    if len(order) == 1:
        return log.groupBy(key).agg(*[F.max_by(c, order[0]).alias(c) for c in keep]).select(key, *keep)
    winner = F.max_by(F.struct(*keep), F.struct(*order))
    return log.groupBy(key).agg(winner.alias("_current")).select(key, "_current.*")


def current_trades(current: DataFrame) -> DataFrame:
    """Current rows in the published shape: assetId (the whole row key), price, timestamp, size."""
    return current.select(F.col("row_key").alias("assetId"), "price", "timestamp", "size")
