"""Previews of the value-level transformations. Each returns rows keyed by ``record_id``."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from roomloom.functions import periods, text
from roomloom.operators.cleanse import override_values
from roomloom.operators.conform import Field
from roomloom.plans.feeds.layout import (
    CLEANSING_RULES,
    IMPERIAL_FIELDS,
    FLAG_FIELDS,
    METRIC_FIELDS,
    OCCUPANCY_FIELDS,
)
from roomloom.plans.feeds.rooms import to_typed_rooms
from roomloom.sources.tables import FEED_COLUMNS, read_table


def _preview_step(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[Column], Column],
    col_names: Iterable[str] = FEED_COLUMNS["rooms"],
) -> DataFrame:
    rooms = read_table(spark, data_dir, "room_headers")
    return rooms.select(
        "record_id", *(transform(col(name)).alias(name) for name in col_names)
    )


def _preview_typed_columns(
    spark: SparkSession, data_dir: str, *selections: Column | Field | str
) -> DataFrame:
    columns = (item.target if isinstance(item, Field) else item for item in selections)
    return to_typed_rooms(read_table(spark, data_dir, "room_headers")).select(
        "record_id", *columns
    )


def value_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the raw identifiers after applying the built-in, property-scoped overrides."""
    rooms = override_values(
        read_table(spark, data_dir, "room_headers"), CLEANSING_RULES
    )
    return rooms.select("record_id", "propertycode", *CLEANSING_RULES.identifiers)


def strip_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the raw room columns with line breaks removed."""
    return _preview_step(spark, data_dir, text.strip_newlines)


def remove_reserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the raw non-identifier columns with reserved characters removed."""
    col_names = (
        name
        for name in FEED_COLUMNS["rooms"]
        if name not in CLEANSING_RULES.identifiers
    )
    return _preview_step(spark, data_dir, text.remove_reserved, col_names)


def mask_reserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the raw identifiers with reserved characters masked."""
    return _preview_step(
        spark, data_dir, text.mask_reserved, CLEANSING_RULES.identifiers
    )


def trim_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the raw room columns with leading and trailing spaces trimmed."""
    return _preview_step(spark, data_dir, text.trim_spaces)


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the raw room columns with blanks and null markers converted to null."""
    return _preview_step(spark, data_dir, text.null_if_marker)


def name_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each room's name, falling back to its id if the name is missing."""
    return _preview_typed_columns(spark, data_dir, "functionRoomName")


def float_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the imperial measurements as floats: zero if missing, null if unparseable."""
    return _preview_typed_columns(spark, data_dir, *IMPERIAL_FIELDS)


def float_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the metric measurements as floats: null if missing or unparseable."""
    return _preview_typed_columns(spark, data_dir, *METRIC_FIELDS)


def lenient_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the occupancy columns cast to integers."""
    return _preview_typed_columns(spark, data_dir, *OCCUPANCY_FIELDS)


def lenient_bool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the flag columns cast to booleans."""
    return _preview_typed_columns(spark, data_dir, *FLAG_FIELDS)


def open_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview validity start times, with missing values set to the open-start sentinel."""
    return _preview_typed_columns(spark, data_dir, "startdatetime")


def open_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview validity end times, with missing and placeholder values set to the open-end sentinel."""
    return _preview_typed_columns(spark, data_dir, "enddatetime")


def shift_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the days before and after each window, as strings since they can reach year 10000."""
    day_before = periods.shift_day(col("startdatetime"), -1).cast("string")
    day_after = periods.shift_day(col("enddatetime"), 1).cast("string")
    return _preview_typed_columns(
        spark, data_dir, day_before.alias("day_before"), day_after.alias("day_after")
    )


def format_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each validity window's bounds in the three formats used for periods."""
    start = col("startdatetime")
    end = col("enddatetime")
    return _preview_typed_columns(
        spark,
        data_dir,
        periods.start_of_day(periods.parse_date(start)).alias("start_of_first_day"),
        periods.format_iso_seconds(start).alias("exact_start"),
        periods.end_of_day(periods.parse_date(end)).alias("end_of_last_day"),
    )
