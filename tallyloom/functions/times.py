"""Column expressions for ``timestamp_ntz`` values interpreted as UTC.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    hour,
    lit,
    make_dt_interval,
    rpad,
    substring,
    translate,
    when,
)

from tallyloom.functions import ColumnOrName, as_column
from tallyloom.functions.text import is_full_match

MICROS_PER_SECOND = 1_000_000
ISO_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z"
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def days_interval(days: int) -> Column:
    """Return an interval of the given number of 24-hour days."""
    return make_dt_interval(lit(days))


def timestamp_literal(dt: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def to_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", as_column(time) - expr(_EPOCH), expr(_MICROSECOND))


def from_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return expr(_EPOCH) + expr(_MICROSECOND) * as_column(micros).cast("decimal(19,0)")


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of full 24-hour periods from ``start`` to ``end``."""
    return call_function(
        "div", as_column(end) - as_column(start), days_interval(1)
    ).cast("int")


def date_of(time: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(time).cast("date")


def truncate_to_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return date_of(time).cast("timestamp_ntz") + make_dt_interval(lit(0), hour(time))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """The real instant that text shaped like ``2025-01-31T08:00:00.000Z`` names, else null."""
    return when(
        is_full_match(text, ISO_TIMESTAMP_PATTERN),
        as_column(text).try_cast("timestamp_ntz"),
    )


def format_iso_timestamp(time: ColumnOrName) -> Column:
    """A time cut to milliseconds and written like ``2025-01-31T08:00:00.000Z``."""
    text = as_column(time).cast("string")
    millis = rpad(substring(text, 21, 3), 3, "0")
    return concat(
        translate(substring(text, 1, 19), " ", "T"), lit("."), millis, lit("Z")
    )
