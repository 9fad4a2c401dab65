"""Text cleansing for values written to delimited files and JSON documents."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    translate,
    trim,
    when,
)

# Characters that downstream consumers do not support, including both file delimiters.
RESERVED_CHARACTERS = "{}[]\\|;<>?/^"
# Replacement for reserved characters in identifiers.
MASK = "%"
# Strings that represent a missing value in a feed.
NULL_MARKERS = ("", "(null)")

_RESERVED = f"[{re.escape(RESERVED_CHARACTERS)}]"
# Only the first of consecutive backslashes counts as reserved; group 1 captures the rest.
_REPLACEABLE = rf"\\(\\*)|{_RESERVED}"


def strip_newlines(text: Column) -> Column:
    """Remove CR and LF without inserting a space."""
    return replace(replace(text, lit("\r")), lit("\n"))


def has_reserved(text: Column) -> Column:
    """Check whether the text contains a reserved character."""
    return text.rlike(_RESERVED)


def remove_reserved(text: Column) -> Column:
    """Remove reserved characters. A run of n backslashes is reduced to n - 1."""
    return regexp_replace(text, _REPLACEABLE, "$1")


def mask_reserved(text: Column) -> Column:
    """Mask reserved characters so that ``A/B`` does not collide with ``AB``."""
    return regexp_replace(text, _REPLACEABLE, f"{MASK}$1")


def trim_spaces(text: Column) -> Column:
    """Trim U+0020 only, preserving tabs and non-breaking spaces."""
    return trim(text)


def null_if_marker(text: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Return null if the trimmed text is a null marker, otherwise the original text."""
    return when(~trim_spaces(text).isin(*markers), text)


def cleansed(
    text: Column, *, identifier: bool = False, markers: Sequence[str] = NULL_MARKERS
) -> Column:
    """Strip newlines, remove reserved characters (mask in identifiers), trim and nullify markers.

    Most values are already clean and need only one regex match. The rest are rewritten inside a
    higher-order function, which keeps the rewrite out of Spark codegen. With twenty columns, the
    generated code would exceed the JVM's JIT size limit and run several times slower.
    """
    marker_pattern = "".join(rf"|{re.escape(marker)}\z" for marker in markers)
    clean_pattern = (
        rf"\A(?! {marker_pattern})[^\r\n{re.escape(RESERVED_CHARACTERS)}]*+(?<! )\z"
    )
    sanitize = mask_reserved if identifier else remove_reserved
    sanitized = array(trim_spaces(sanitize(strip_newlines(text))))
    sanitized_or_null = get(F.filter(sanitized, lambda value: ~value.isin(*markers)), 0)
    return when(text.rlike(clean_pattern), text).otherwise(sanitized_or_null)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_ascii_letters(text: Column) -> Column:
    """Keep only ASCII letters and lowercase them, so that ``U-Shape`` matches ``u shape``."""
    return ascii_lower(regexp_replace(text, "[^A-Za-z]", ""))


def join_distinct_sorted(names: Column) -> Column:
    """Sort an array's distinct, non-null names and join with commas; null if there are none."""
    distinct_names = array_distinct(array_compact(names))
    return when(size(distinct_names) > 0, array_join(sort_array(distinct_names), ","))
