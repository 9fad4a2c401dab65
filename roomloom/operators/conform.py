"""Conform a DataFrame to a target schema."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col


@dataclass(frozen=True)
class Field:
    """A source-to-target mapping for one column of a typed schema.

    Attributes:
        source: The input column name.
        target: The output column name.
        parse: Converts the input value to the output value. Defaults to a pass-through.
        fallback: The input column to use when ``source`` is null.
    """

    source: str
    target: str
    parse: Callable[[Column], Column] | None = None
    fallback: str | None = None

    @cached_property
    def column(self) -> Column:
        """The expression that computes this field."""
        value = (
            coalesce(self.source, self.fallback) if self.fallback else col(self.source)
        )
        return (self.parse(value) if self.parse else value).alias(self.target)


def conform(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace source columns with their target fields. Unmapped columns are kept and come first."""
    source_columns = {field.source for field in fields}
    passthrough_columns = [name for name in df.columns if name not in source_columns]
    return df.select(*passthrough_columns, *(field.column for field in fields))


def require_columns(df: DataFrame, names: Iterable[str], label: str) -> DataFrame:
    """Select the named columns case-insensitively, or raise an error listing any missing ones."""
    names = list(names)
    if df.columns == names:
        return df
    column_lookup = {name.lower(): name for name in reversed(df.columns)}
    missing = [name for name in names if name.lower() not in column_lookup]
    if missing:
        raise ValueError(f"{label} lacks the columns: {', '.join(missing)}")
    return df.select(*(column_lookup[name.lower()] for name in names)).toDF(*names)
