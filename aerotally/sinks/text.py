"""Text file sinks. Writes fail if the output directory already exists, leaving it unchanged."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, concat_ws, count_if

from aerotally.functions.fields import format_flight_line
from aerotally.functions.rank_text import format_rank_text
from aerotally.schema import FLIGHT_COLUMNS

log = logging.getLogger(__name__)


def write_flight_lines(df: DataFrame, output_dir: str) -> None:
    """Write rows of ten string fields as comma-delimited lines without a header.

    Logs a warning with the number of lines that have a comma inside a field, because downstream
    jobs split flight lines on every comma.
    """
    observation = Observation()
    has_comma = concat_ws("", *FLIGHT_COLUMNS).contains(",")
    observed_df = df.observe(observation, count_if(has_comma).alias("quoted"))
    observed_df.select(format_flight_line()).write.text(output_dir)
    if quoted_count := observation.get["quoted"]:
        log.warning(
            "%d lines in %s have a comma inside a quoted field",
            quoted_count,
            output_dir,
        )


def write_rank_text(rankings_df: DataFrame, column: str, output_dir: str) -> None:
    """Write each ``airport`` and its ranking ``column`` as a line like ``(QXH,{(X2),(ZB)})``."""
    rankings_df.select(format_rank_text(col("airport"), col(column))).write.text(
        output_dir
    )
