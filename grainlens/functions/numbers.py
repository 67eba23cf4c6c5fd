"""Numeric parsing and rounding expressions (ANSI-safe: nothing here raises)."""

from pyspark.sql import Column, functions as F


def nan_to_null(c: Column) -> Column:
    """NaN and infinities become null, so comparisons never see them."""
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)


# A plain decimal number; the cast alone also takes type suffixes (3000d) and hexadecimal forms.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def decimal_text(c: Column) -> Column:
    """Text that is a decimal number to double; anything else, and a value out of range, gives null."""
    return F.when(c.rlike(_DECIMAL), nan_to_null(c.try_cast("double")))


def parse_number(c: Column) -> Column:
    """Text to double after removing thousands commas and spaces; junk gives null, zero stays."""
    return decimal_text(F.translate(c, ", \t\u00a0", ""))


def first_number(c: Column) -> Column:
    """First number in a cell, with optional minus sign and decimals; commas removed.

    ``Rs 3,450/-`` gives 3450 and ``-3450`` stays negative; a cell without digits gives null.
    """
    no_commas = F.regexp_replace(c, ",", "")
    token = F.regexp_extract(no_commas, r"(-?\d+(?:\.\d+)?)", 1)
    return F.when(F.length(token) > 0, token.try_cast("double"))


def round_even(c: Column, scale: int = 2) -> Column:
    """Round half to even (banker's rounding), matching NumPy and DuckDB ``round_even``.

    Like NumPy, the value is scaled by ``10**scale`` in double arithmetic, rounded to
    an integer half-to-even and scaled back. ``bround(c, scale)`` alone would decide
    ties on the shortest decimal form of the double (4356.315 -> 4356.32), while
    the stored binary value is below the tie (4356.31).
    """
    if scale <= 0:
        return F.bround(c, scale)
    factor = float(10 ** scale)
    return F.bround(c * factor, 0) / factor
