"""Compare a job's output with a DuckDB reference query over the same tables."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and small float differences."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    assert actual.column_names == expected.column_names
    assert _describe_types(actual) == _describe_types(expected)
    actual_counts = Counter(_rows(actual))
    expected_counts = Counter(_rows(expected))
    extra = sorted(
        (actual_counts - expected_counts).elements(), key=_repr_without_floats
    )
    missing = sorted(
        (expected_counts - actual_counts).elements(), key=_repr_without_floats
    )
    assert len(extra) == len(missing), f"surplus {extra[:2]}, missing {missing[:2]}"
    for actual_row, expected_row in zip(extra, missing):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, wanted {expected_row}"


def _describe_types(table: pa.Table) -> list[str]:
    """Return the column types as strings, ignoring nullability and list element names."""

    def format_type(arrow_type: pa.DataType) -> str:
        if pa.types.is_list(arrow_type):
            return f"[{format_type(arrow_type.value_type)}]"
        if pa.types.is_struct(arrow_type):
            return str({field.name: format_type(field.type) for field in arrow_type})
        return str(arrow_type)

    return [format_type(arrow_type) for arrow_type in table.schema.types]


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _rows(table: pa.Table) -> list[tuple]:
    return [_to_hashable(row) for row in table.to_pylist()]


def _repr_without_floats(value: object) -> str:
    if isinstance(value, tuple):
        return ",".join(map(_repr_without_floats, value))
    return "" if isinstance(value, float) else repr(value)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6)
    return a == b
