"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert to a zoned timestamp first, which
shifts wall-clock times that fall into a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, replace, trunc


def seconds_between(start: Column, end: Column) -> Column:
    """Return elapsed seconds, truncated toward zero, treating every day as 86400 seconds."""
    return (end - start).cast("bigint")


def epoch_microseconds(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    elapsed = timestamp - lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(19, 6)") * 1_000_000).cast("bigint")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(timestamp))


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(timestamp.cast("date"), "month")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a whole-second timestamp as ``yyyy-MM-ddTHH:mm:ss``."""
    return replace(timestamp.cast("string"), lit(" "), lit("T"))
