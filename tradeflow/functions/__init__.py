"""Column expressions shared by the operators."""

from tradeflow.functions.cellbytes import cell_to_double, cell_to_long, double_to_cell, long_to_cell
from tradeflow.functions.instants import instant_millis, is_valid_instant, utc_date
from tradeflow.functions.jsonfields import (
    is_finite,
    json_kind,
    numeric_value,
    parse_json_object,
    scalar_text,
)
from tradeflow.functions.keys import row_key

__all__ = [
    "cell_to_double",
    "cell_to_long",
    "double_to_cell",
    "long_to_cell",
    "instant_millis",
    "is_valid_instant",
    "utc_date",
    "is_finite",
    "json_kind",
    "numeric_value",
    "parse_json_object",
    "scalar_text",
    "row_key",
]
