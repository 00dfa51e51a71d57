"""Format and parse rank text, such as ``(QXH,{(X2),(ZB)})``, and build CQL INSERT statements."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
)

# In rank text, an airport is three uppercase letters followed by a comma. Ranked codes consist
# of uppercase letters and digits.
_AIRPORT = "([A-Z]{3}),"
_CODE_CHARACTER = "[A-Z0-9]"


def format_rank_text(airport: Column, codes: Column) -> Column:
    """Format an airport and its ranked codes as one line, without escaping."""
    items = transform(codes, lambda code: concat(lit("("), code, lit(")")))
    return format_string("(%s,{%s})", airport, array_join(items, ","))


def contains_airport(line: Column) -> Column:
    """Check whether a line of rank text contains an airport code."""
    return line.rlike(_AIRPORT)


def extract_airport(line: Column) -> Column:
    """Extract the first airport code from a line of rank text."""
    return regexp_extract(line, _AIRPORT, 1)


def extract_codes(line: Column, width: int) -> Column:
    """Extract all ``width``-character codes after the first airport, from left to right."""
    rest = regexp_extract(line, f"(?s){_AIRPORT}(.*)", 2)
    return regexp_extract_all(rest, lit(f"{_CODE_CHARACTER}{{{width}}}"), 0)


def build_insert_statement(table: str, col_name: str) -> Column:
    """Build a CQL INSERT into ``table`` for a row's ``airport`` and array column ``col_name``."""
    return concat(
        lit(f"INSERT INTO {table} (airport, {col_name}) VALUES ("),
        _quote_cql_string(col("airport")),
        lit(", ["),
        array_join(transform(col_name, _quote_cql_string), ","),
        lit("]);"),
    )


def _quote_cql_string(text: Column) -> Column:
    quote = lit("'")
    return concat(quote, replace(text, quote, lit("''")), quote)
