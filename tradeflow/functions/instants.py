"""Exchange-time text: strict validation and conversion to epoch milliseconds.

The exchange time travels as ISO-8601 text and is kept verbatim in the row key.
At rest it becomes epoch milliseconds, floored, and a UTC trade date.  Only the
form ``YYYY-MM-DDThh:mm:ss[.f{1,9}]Z`` is accepted; a bare date, an offset, a
space for ``T``, a lower-case ``z`` or an impossible date is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted spelling of an instant.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"

# Other spellings of an instant in UTC: t or a space for T; z, +00:00 or nothing for Z.
LOOSE_INSTANT_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[Tt ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?)(?:[Zz]|\+00:00)?\z"
)
EPOCH_MILLIS_PATTERN = r"^[0-9]{13}\z"

MILLIS_PER_DAY = 86_400_000


def instant_millis(text: Column) -> Column:
    """Epoch milliseconds of a strict ISO instant, floored; NULL if invalid.

    The text carries its own zone (``Z``), so the session time zone plays no
    part.  Fractions finer than a microsecond are dropped and the rest floored
    to the millisecond, also before 1970.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.unix_millis(F.try_to_timestamp(text)))


def loose_instant_millis(text: Column) -> Column:
    """Epoch milliseconds of an instant in any spelling that leaves no doubt; NULL for others.

    Besides the strict form: another separator or zone mark for UTC, no zone,
    or 13 digits of epoch milliseconds.  A bare date names no instant.
    """
    strict = F.regexp_replace(text, LOOSE_INSTANT_PATTERN, "$1T$2Z")
    return F.when(text.rlike(EPOCH_MILLIS_PATTERN), text.try_cast("bigint")).otherwise(instant_millis(strict))


def is_valid_instant(text: Column) -> Column:
    """True when ``text`` is a strict ISO instant naming a real time."""
    return instant_millis(text).isNotNull()


def utc_date(millis: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(millis / F.lit(MILLIS_PER_DAY)).cast("int"))
