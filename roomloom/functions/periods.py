"""Derive unavailability periods from a validity window and a status code.

Bounds are passed as ISO strings throughout: the day after ``9999-12-31`` must be representable,
and values must not be shifted by time zone conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    date_add,
    lit,
    overlay,
    struct,
    substring,
    when,
)

from roomloom.functions.text import NULL_MARKERS, null_if_marker

# Sentinel values written to documents when a window has no start or end.
OPEN_START = "1900-01-01T00:00:00"
OPEN_END = "9999-12-31T23:59:59"
# Placeholder dates that source systems use for open-ended windows.
OPEN_END_PLACEHOLDERS = ("2099-12-31", "2199-12-31")
# Status code indicating that the window describes availability rather than a closure.
AVAILABLE = "AV"

_ISO_BOUND = (
    r"\A\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d++)?)?)?\z"
)


def start_or_open(start: Column) -> Column:
    """Replace a missing start with :data:`OPEN_START`."""
    return coalesce(null_if_marker(start), lit(OPEN_START))


def end_or_open(end: Column) -> Column:
    """Replace a missing or placeholder end with :data:`OPEN_END`, using string comparison."""
    return coalesce(
        null_if_marker(end, NULL_MARKERS + OPEN_END_PLACEHOLDERS), lit(OPEN_END)
    )


def parse_date(bound: Column) -> Column:
    """Parse the date from an ISO string with an optional time; null if it is invalid."""
    return when(bound.rlike(_ISO_BOUND), substring(bound, 1, 10).try_cast("date"))


def shift_day(bound: Column, days: int) -> Column:
    """Add ``days`` to the bound's date."""
    return date_add(parse_date(bound), days)


def start_of_day(day: Column) -> Column:
    """Format a date as an ISO timestamp at 00:00:00."""
    return concat(day.cast("string"), lit("T00:00:00"))


def end_of_day(day: Column) -> Column:
    """Format a date as an ISO timestamp at 23:59:59."""
    return concat(day.cast("string"), lit("T23:59:59"))


def format_iso_seconds(bound: Column) -> Column:
    """Format a bound truncated to seconds, filling missing time components with zeros."""
    time = overlay(lit("00:00:00"), substring(bound, 12, 8), 1)
    return concat(parse_date(bound).cast("string"), lit("T"), time)


def closures(status_code: Column, start: Column, end: Column) -> Column:
    """Return an array of one or two unavailability periods with inclusive bounds.

    ``start`` and ``end`` come from :func:`start_or_open` and :func:`end_or_open`. An available
    window yields its complement; any other window yields itself. Consumers rely on two
    quirks of an available window with an open start: with an open end it yields a period that
    ends in 1899, and with a fixed end it yields the window itself.
    """

    def make_period(period_start: Column, period_end: Column) -> Column:
        return struct(
            period_start.alias("startDateTime"), period_end.alias("endDateTime")
        )

    before = make_period(lit(OPEN_START), end_of_day(shift_day(start, -1)))
    during = make_period(format_iso_seconds(start), end_of_day(parse_date(end)))
    after = make_period(start_of_day(shift_day(end, 1)), lit(OPEN_END))
    is_available = status_code == AVAILABLE
    return (
        when(is_available & (end == OPEN_END), array(before))
        .when(is_available & (start != OPEN_START), array(before, after))
        .otherwise(array(during))
    )
