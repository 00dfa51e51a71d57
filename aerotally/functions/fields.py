"""Parsing and formatting for the text fields of a flight record."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    replace,
    trim,
    when,
)

from aerotally.schema import FLIGHT_COLUMNS, FLIGHT_TYPES, MISSING_MARKER

# Valid formats for each data type. Spark's casts alone would also accept 'NaN', '1e3' or
# '2008-2', and a single NaN permanently corrupts a running mean.
_TYPE_PATTERNS = {
    "int": r"[0-9]{1,9}",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "double": r"[+-]?[0-9]{1,9}(?:\.[0-9]+)?",
}

# Matches one CSV field: any leading quoted sections, then everything up to the next comma.
_CSV_FIELD = r'(?:"[^"]*+"?+)*+[^,]*+'


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""


def is_missing(field: Column) -> Column:
    """Check whether a text field is null, empty or the missing-value marker."""
    return field.isNull() | field.isin("", MISSING_MARKER)


def parse_field(field: Column, dtype: str) -> Column:
    """Cast a text field to Spark type ``dtype``; return null if it is missing or malformed."""
    if dtype == "string":
        return when(~is_missing(field), field)
    return when(field.rlike(rf"\A *{_TYPE_PATTERNS[dtype]} *\z"), field.try_cast(dtype))


def any_missing() -> Column:
    """Check whether any of a row's ten text fields is missing."""
    return reduce(or_, (is_missing(col(name)) for name in FLIGHT_COLUMNS))


def any_malformed() -> Column:
    """Check whether any of a row's ten text fields is present but cannot be parsed as its type."""
    fields = [
        (col(name), dtype)
        for name, dtype in FLIGHT_TYPES.items()
        if dtype in _TYPE_PATTERNS
    ]
    return reduce(
        or_, (~is_missing(f) & parse_field(f, dtype).isNull() for f, dtype in fields)
    )


def clean_field(field: Column) -> Column:
    """Remove double quotes from a raw CSV field; use the missing-value marker if null or empty."""
    return coalesce(nullif(replace(field, lit('"')), lit("")), lit(MISSING_MARKER))


def format_flight_line() -> Column:
    """Format a row's ten text fields as a CSV line, quoting fields that contain a comma."""
    quote = lit('"')
    fields = [col(name) for name in FLIGHT_COLUMNS]
    return concat_ws(
        ",",
        *(when(f.contains(","), concat(quote, f, quote)).otherwise(f) for f in fields),
    )


def has_csv_fields(line: Column, min_fields: int) -> Column:
    """Check whether a CSV line has at least ``min_fields`` fields."""
    return line.rlike(rf"\A(?:{_CSV_FIELD},){{{min_fields - 1}}}")
