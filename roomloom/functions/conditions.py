"""Helpers for combining boolean columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, isnotnull, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def all_not_null(column_names: Iterable[str]) -> Column:
    """Check whether all the named columns are non-null."""
    return all_of(isnotnull(name) for name in column_names)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    labels = (when(condition, label) for label, condition in conditions.items())
    return array_compact(array(*labels))
