"""Parse pipe-delimited text into records and fields.

Spark's CSV reader applies one header and line separator to all files in a scan, and does not expose
a record's field count. Inbox files vary in all three, so they are parsed with column expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from roomloom.functions.text import ascii_lower

# All quantifiers are possessive, so long fields match in linear time without growing the stack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^|\r\n]++|\r(?!\n))*+"
_RECORD = rf"{_FIELD}(?:\|{_FIELD})*+"


def split_records(text: Column) -> Column:
    """Split a file into non-empty records, including the header. LF or CRLF ends a record."""
    return array_remove(
        regexp_extract_all(text, lit(rf"({_RECORD})(?:\r?\n|\z)"), 1), ""
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Empty fields, quoted or not, become null."""

    def parse_field(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        unquoted = when(field.startswith('"'), unescaped).otherwise(field)
        return when(~field.isin("", '""'), unquoted)

    matches = regexp_extract_all(concat(record, lit("|")), lit(rf"({_FIELD})\|"), 1)
    fields = when(record.contains('"'), matches).otherwise(split(record, r"\|"))
    return transform(fields, parse_field)


def parse_header_names(text: Column) -> Column:
    """Return the header's column names in ASCII lowercase, or null for an empty file."""
    header = regexp_extract(text, rf"\A(?:\r?\n)*+({_RECORD})", 1)
    return get(transform(array_remove(array(ascii_lower(header)), ""), split_fields), 0)
