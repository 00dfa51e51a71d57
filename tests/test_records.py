"""Compare flight line and wide CSV row parsing to pure-Python reference implementations."""

import csv
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from aerotally.functions.fields import has_csv_fields
from aerotally.operators.records import parse_and_validate_lines
from aerotally.plans.ingest.cleaning import clean_fields
from aerotally.schema import FLIGHT_COLUMNS, FLIGHT_TYPES, RAW_POSITIONS, RAW_WIDTH
from aerotally.sources.files import with_raw_fields
from tests.support import FLIGHT_LINES, create_df, rows

few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)

# Synthetic field values, most of them deliberately malformed.
FIELDS = [
    "7",
    "0700",
    " 12 ",
    "-2.00",
    "+3.5",
    "2008-02-29",
    " 2008-12-31 ",
    "Z7 (1)",
    "",
    " ",
]
FIELDS += [
    "false",
    "False",
    "NaN",
    "Infinity",
    "1e3",
    "1d",
    "0x1F",
    "7.",
    ".5",
    "--",
    "12:30",
    "٣",
]
FIELDS += [
    "999999999",
    "1000000000",
    "7\n",
    "\t7",
    "2007-02-29",
    "2008-2-3",
    "0000-01-01",
    '"XD"',
]


def is_digits(text: str, max_length: int) -> bool:
    return text.isascii() and text.isdigit() and len(text) <= max_length


def read_by_hand(field: str, kind: str) -> object:
    text = field.strip(" ")
    if field in ("", "false"):
        return None
    if kind == "string":
        return field
    if kind == "int":
        return int(text) if is_digits(text, 9) else None
    if kind == "double":
        integer_part, point, fraction = text[text[:1] in ("+", "-") :].partition(".")
        is_valid = is_digits(integer_part, 9) and (not point or is_digits(fraction, 99))
        return float(text) if is_valid else None
    try:
        return dt.date.fromisoformat(text) if text.count("-") == 2 else None
    except ValueError:
        return None


def test_parsing_matches_reference_for_every_value_position_and_width(spark):
    lines = [
        ",".join([field] * width) for field in FIELDS for width in (1, 9, 10, 11, 13)
    ]
    validated = parse_and_validate_lines(
        create_df(spark, [(line,) for line in lines + FLIGHT_LINES], "line string")
    )
    for line, *values, malformed in rows(validated):
        fields = (line.split(",") + [""] * 10)[:10]
        assert values == list(map(read_by_hand, fields, FLIGHT_TYPES.values()))
        populated_count = sum(field not in ("", "false") for field in fields)
        assert malformed == (
            line.count(",") != 9 or populated_count > 10 - values.count(None)
        )


cells = st.text('a1 ,"\\#é', max_size=4)
wide_rows = st.tuples(st.lists(cells, min_size=35, max_size=40), st.booleans())


@few_large_examples
@given(wide_rows)
def test_truncated_wide_row_parsing_matches_csv_module(spark, wide_row):
    values, quote_all = wide_row
    full_line = ",".join(
        (
            '"' + value.replace('"', '""') + '"'
            if quote_all or {*value} & {*',"'}
            else value
        )
        for value in values
    )
    lines = create_df(
        spark,
        [(full_line[:end],) for end in range(1, len(full_line) + 1)],
        "line string",
    )
    cleaned = clean_fields(with_raw_fields(lines))
    has_all_fields = has_csv_fields(col("line"), RAW_WIDTH)
    for line, *fields, is_complete in rows(
        cleaned.select("line", *FLIGHT_COLUMNS, has_all_fields)
    ):
        parsed = next(csv.reader([line]))
        padded = parsed + [""] * RAW_WIDTH
        assert fields == [
            padded[pos].replace('"', "") or "false" for pos in RAW_POSITIONS
        ], line
        assert is_complete == (len(parsed) >= RAW_WIDTH), line


def test_huge_quoted_field_does_not_overflow_stack(spark):
    line = '"' + 'x"",' * 200_000 + '"' + ",1" * 36
    parsed = with_raw_fields(create_df(spark, [(line,)], "line string"))
    has_all_fields = has_csv_fields(col("line"), RAW_WIDTH)
    assert rows(parsed.select("arr_delay", has_all_fields)) == [("1", True)]
