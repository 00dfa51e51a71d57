"""Archive a directory of source text files as a table with one row per line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from aerotally.operators.broadcast import broadcast_if_small
from aerotally.sources.files import read_lines_with_position
from aerotally.workspace import materialize, materialize_columnar


def number_lines(lines_with_position: DataFrame) -> DataFrame:
    """Convert each line's position (``place``) to a 1-based ``line_no`` within its file.

    Avoids sorting files by adding the row counts of earlier splits to a line's row in its split.
    """
    lines = materialize_columnar(
        lines_with_position.select("file_name", "place.*", "line")
    )
    split_keys = ["file_path", "file_block_start"]
    splits = lines.groupBy(*split_keys).agg(
        F.max("row").alias("last_row"), count("*").alias("size")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = materialize(
        splits.select(*split_keys, (last_line_no - col("last_row")).alias("shift"))
    )
    joined = lines.join(broadcast_if_small(offsets), split_keys)
    return joined.select(
        "file_name", (col("row") + col("shift")).alias("line_no"), "line"
    )


def archive_files(spark: SparkSession, source: str, output: str) -> None:
    """Write the numbered lines of the files in ``source`` to a new Parquet table at ``output``."""
    number_lines(read_lines_with_position(spark, source)).write.parquet(output)
