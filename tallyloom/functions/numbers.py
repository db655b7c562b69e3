"""ANSI-safe numeric expressions that use exact arithmetic where ties could affect the result."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bround,
    call_function,
    get,
    lit,
    nullifzero,
    try_divide,
    try_mod,
    when,
)

from tallyloom.functions import ColumnOrName, as_column
from tallyloom.functions.text import (
    WHITESPACE_PATTERN,
    is_full_match,
    extract_first_match,
)

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
SHORT_INTEGER_PATTERN = r"[+-]?[0-9]{1,9}"


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    number = as_column(number)
    return when(F.abs(number.cast("double")) < math.inf, number)


def parse_number(text: ColumnOrName, padded: bool = False) -> Column:
    """Parse a finite ASCII decimal number, returning null if invalid. A plain cast would accept ``12d``.

    Leading and trailing whitespace is allowed only if ``padded`` is true.
    """
    padding = f"{WHITESPACE_PATTERN}*+" if padded else ""
    number = extract_first_match(
        text, rf"\A{padding}({DECIMAL_PATTERN}){padding}\z"
    ).try_cast("double")
    # Unlike ``finite_or_null``, this evaluates the regex only once.
    return get(array_remove(array_remove(array(number), math.inf), -math.inf), 0)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an integer of up to nine ASCII digits, returning null if invalid."""
    return when(
        is_full_match(text, SHORT_INTEGER_PATTERN), as_column(text).try_cast("int")
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * part / total`` without rounding, or null if ``total`` is 0."""
    return try_divide(as_column(part) * 100.0, total)


def to_exact_decimal(count: ColumnOrName) -> Column:
    """Cast a count to decimal so that two counts can be multiplied without overflow or precision loss."""
    return as_column(count).cast("decimal(19,0)")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, truncating toward zero. Returns null if the divisor is 0."""
    return call_function("div", dividend, nullifzero(divisor))


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide two counts exactly and round to an integer using HALF_UP rounding."""
    return integer_divide(dividend * 2 + divisor, divisor * 2)


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide two counts exactly and round to an integer using HALF_EVEN rounding."""
    rounded = divide_half_up(dividend, divisor)
    is_tie = try_mod(dividend, divisor) * 2 == divisor
    return when(is_tie, rounded - rounded % 2).otherwise(rounded)


def format_money(amount: ColumnOrName) -> Column:
    """Format an amount with one or two decimal places (HALF_EVEN rounding), e.g. ``70.0`` or ``418.25``."""
    return call_function(
        "format_number", bround(finite_or_null(amount), 2), lit("0.0#")
    )
