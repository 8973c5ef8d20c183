"""Row keys of the trade table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(asset: Column, time_text: Column) -> Column:
    """``asset + "_" + time text``, both verbatim.

    One instant spelled two ways gives two keys.  ``concat`` (not ``concat_ws``)
    keeps a NULL part visible as a NULL key.
    """
    return F.concat(asset, F.lit("_"), time_text)
