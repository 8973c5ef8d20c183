"""8-byte big-endian cell values, as the keyed store writes them.

Doubles are stored with their exact IEEE-754 bits and longs as signed
two's-complement.  Spark cannot cast a double to binary, so the bits come from
``java.lang.Double`` through ``try_reflect``; the byte layout itself is plain
hex arithmetic.  ``try_reflect`` returns NULL for a NULL input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_WIDTH = 8


def long_to_cell(x: Column) -> Column:
    """Signed long to its 8 big-endian bytes."""
    return F.unhex(F.lpad(F.hex(x), 2 * CELL_WIDTH, "0"))


def double_bits(x: Column) -> Column:
    """Raw IEEE-754 bits of a double as a signed long."""
    return F.try_reflect(F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"), x).cast("bigint")


def double_to_cell(x: Column) -> Column:
    """Double to the 8 big-endian bytes of its bits."""
    return long_to_cell(double_bits(x))


def cell_to_long(b: Column) -> Column:
    """8 big-endian bytes to a signed long; NULL when not exactly 8 bytes."""
    return F.when(F.octet_length(b) == CELL_WIDTH, F.conv(F.hex(b), 16, -10).cast("bigint"))


def cell_to_double(b: Column) -> Column:
    """8 big-endian bytes to the double with those bits; NULL when not 8 bytes."""
    return F.try_reflect(
        F.lit("java.lang.Double"), F.lit("longBitsToDouble"), cell_to_long(b)
    ).cast("double")
