"""Parse text lines and messages into typed flight records. All steps support streaming."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_size, col, explode, get, split

from aerotally.functions.fields import any_malformed, parse_field
from aerotally.schema import FLIGHT_COLUMNS, FLIGHT_TYPES, MISSING_MARKER


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message's value into the string column ``line``."""
    return messages.withColumn("line", col("msg_value").cast("string"))


def split_lines(lines: DataFrame) -> DataFrame:
    """Split ``line`` into ten string columns, flagging other field counts as ``wrong_width``.

    Lines are split on every comma, including commas inside quotes.
    """
    num_fields = len(FLIGHT_COLUMNS)
    # Exploding a one-element array stops the optimizer from inlining the split into each filter.
    fields = explode(array(split("line", ",", num_fields + 1)))
    return lines.withColumn("_fields", fields).select(
        *lines.columns,
        *(
            get("_fields", index).alias(name)
            for index, name in enumerate(FLIGHT_COLUMNS)
        ),
        (array_size("_fields") != num_fields).alias("wrong_width"),
    )


def cast_fields(fields: DataFrame) -> DataFrame:
    """Cast the ten string fields to their schema types; missing or invalid values become null."""
    typed_columns = {
        name: parse_field(col(name), dtype) for name, dtype in FLIGHT_TYPES.items()
    }
    return fields.withColumns(typed_columns)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into typed flight columns. Fields unused downstream are not parsed."""
    return cast_fields(split_lines(lines)).drop("wrong_width")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into typed flight columns."""
    return parse_lines(decode_messages(messages)).drop("line")


def parse_complete_messages(messages: DataFrame) -> DataFrame:
    """Parse like :func:`parse_messages`, dropping messages that contain the missing marker.

    This is the completeness check for the streaming rankings. It requires no parsing and, unlike
    the check on stored flights, accepts empty or unparseable fields.
    """
    lines = decode_messages(messages)
    return parse_lines(lines.filter(~col("line").contains(MISSING_MARKER))).drop("line")


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse like :func:`parse_lines`, flagging bad field counts or values as ``malformed``."""
    flagged = split_lines(lines).withColumn(
        "malformed", col("wrong_width") | any_malformed()
    )
    return cast_fields(flagged).drop("wrong_width")
