"""Shared definitions for corpus operators: word patterns, document keys and row selection.

A corpus has an integer ``doc_id`` and a ``text``. Both may be null or duplicated, and additional
columns are allowed. Operators select their input columns first to avoid name collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def doc_id() -> Column:
    """Return the document ID as a long."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256, used in place of the text in shuffles."""
    return unhex(substring(sha2(text, 256), 1, 32))


def doc_key() -> Column:
    """Build a non-null join key that rows share only if both ID and text are equal."""
    return digest(concat(text_or_empty("doc_id"), lit(":"), text_or_empty())).alias(
        "doc_key"
    )


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct and add ``doc_key``; ``select("row.*")`` unpacks."""
    return docs.select(struct("*").alias("row"), doc_key())
