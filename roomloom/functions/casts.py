"""Lenient casts that return null for unparseable text, regardless of the session's ANSI mode.

Every cast is guarded by a regex. This rejects formats that Spark would accept (``1f``,
``NaN``, hexadecimal) and avoids the exception that a failing ``try_cast`` raises internally.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring_index, when

# Accepted boolean literals (case-insensitive).
TRUE_VALUES = ("t", "true", "y", "yes", "1")
FALSE_VALUES = ("f", "false", "n", "no", "0")


def _matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches, ignoring surrounding ASCII whitespace."""
    return text.rlike(rf"\A\s*+(?:{pattern})\s*+\z")


def to_float(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent as a 32-bit float."""
    decimal_pattern = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
    return when(_matches_pattern(text, decimal_pattern), text.cast("float"))


def to_float_or_zero(text: Column) -> Column:
    """Like :func:`to_float`, but null defaults to zero. Invalid input still returns null."""
    return to_float(coalesce(text, lit("0")))


def to_int(text: Column) -> Column:
    """Parse a decimal as a 32-bit int, truncating toward zero; null for exponents or overflow."""
    int_part = substring_index(text, ".", 1).try_cast("int")
    return when(_matches_pattern(text, r"[+-]?\d++\.?\d*+"), int_part).when(
        _matches_pattern(text, r"[+-]?\.\d*+"), 0
    )


def to_boolean(text: Column) -> Column:
    """Parse a string as a boolean."""
    true_re, false_re = (
        f"(?i:{'|'.join(literals)})" for literals in (TRUE_VALUES, FALSE_VALUES)
    )
    return when(_matches_pattern(text, true_re), True).when(
        _matches_pattern(text, false_re), False
    )


def positive_or_null(number: Column) -> Column:
    """Return the number if it is finite and positive, otherwise null."""
    return when((number > 0) & (number < float("inf")), number)
