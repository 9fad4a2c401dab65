"""Table-level cleansing for raw text feeds."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from roomloom.functions.text import NULL_MARKERS, cleansed


@dataclass(frozen=True)
class Override:
    """A rule replacing raw value ``old`` with ``new`` in ``column`` for rows matching ``scope``."""

    scope: str
    column: str
    old: str
    new: str | None


@dataclass(frozen=True)
class CleansingRules:
    """Feed cleansing rules. Column names must be lowercase and are matched case-insensitively.

    Attributes:
        identifiers: Columns whose reserved characters are masked rather than removed.
        exempt: Columns excluded from cleansing, such as slash-separated dates.
        scope_column: The column matched against ``Override.scope``.
        overrides: Replacements applied before cleansing. Rules for missing columns are skipped.
        null_markers: Values treated as null after cleansing.
    """

    identifiers: tuple[str, ...] = ()
    exempt: tuple[str, ...] = ()
    scope_column: str | None = None
    overrides: tuple[Override, ...] = ()
    null_markers: tuple[str, ...] = NULL_MARKERS

    def treating(self, column: str, *, like: str) -> Self:
        """Return a copy that also applies the overrides and masking of ``like`` to ``column``."""
        new_rules = (
            replace(rule, column=column)
            for rule in self.overrides
            if rule.column == like
        )
        id_cols = (column,) if like in self.identifiers else ()
        return replace(
            self,
            identifiers=self.identifiers + id_cols,
            overrides=(*self.overrides, *new_rules),
        )


def cleanse(
    df: DataFrame, rules: CleansingRules, columns: Iterable[str] | None = None
) -> DataFrame:
    """Apply overrides, then cleanse the given columns (all string columns by default)."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    names = [name for name in columns if name.lower() not in rules.exempt]
    scope = _resolve_scope_column(df, rules, names)
    return df.withColumns({name: _cleanse_column(name, scope, rules) for name in names})


def override_values(df: DataFrame, rules: CleansingRules) -> DataFrame:
    """Apply only the overrides. Rules match on raw values, and the last match takes precedence."""
    override_columns = {rule.column for rule in rules.overrides}
    names = [name for name in df.columns if name.lower() in override_columns]
    scope = _resolve_scope_column(df, rules, names)
    return df.withColumns(
        {name: _override_column(name, scope, rules) for name in names}
    )


def cleanse_cells(cells: DataFrame, rules: CleansingRules) -> DataFrame:
    """Add the cleansed ``value`` to unpivoted rows of ``scope``, ``column_name``, ``raw_value``."""
    name = col("column_name")
    raw = col("raw_value")
    corrected = raw
    for rule in rules.overrides:
        matches_rule = (
            (col("scope") == rule.scope) & (name == rule.column) & (raw == rule.old)
        )
        corrected = when(matches_rule, rule.new).otherwise(corrected)
    markers = rules.null_markers
    value = (
        when(name.isin(*rules.exempt), raw)
        .when(
            name.isin(*rules.identifiers),
            cleansed(corrected, identifier=True, markers=markers),
        )
        .otherwise(cleansed(corrected, markers=markers))
    )
    return cells.withColumn("value", value)


def _resolve_scope_column(
    df: DataFrame, rules: CleansingRules, names: list[str]
) -> str | None:
    """Resolve the scope column case-insensitively. It is required if any override applies."""
    scope = next(
        (name for name in df.columns if name.lower() == rules.scope_column), None
    )
    affected = {rule.column for rule in rules.overrides} & {
        name.lower() for name in names
    }
    if affected and scope is None:
        raise ValueError(
            f"Overrides of {sorted(affected)} need the column {rules.scope_column!r}"
        )
    return scope


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference, since names from file headers may contain dots."""
    return col("`" + name.replace("`", "``") + "`")


def _override_column(name: str, scope: str | None, rules: CleansingRules) -> Column:
    value = raw = _quoted_column(name)
    for rule in rules.overrides:
        if rule.column == name.lower():
            matches_rule = (_quoted_column(scope) == rule.scope) & (raw == rule.old)
            value = when(matches_rule, rule.new).otherwise(value)
    return value


# Cache the expressions: Columns are immutable, and building one takes many JVM calls.
@cache
def _cleanse_column(name: str, scope: str | None, rules: CleansingRules) -> Column:
    value = _override_column(name, scope, rules)
    is_identifier = name.lower() in rules.identifiers
    return cleansed(value, identifier=is_identifier, markers=rules.null_markers)
