"""Batch and streaming readers for input text files.

A ``source`` is a folder of files, or a *line table*: a Parquet table, named ``*.parquet``, that
archives such files as rows of ``file_name``, ``line_no`` and ``line``. Jobs accept either.
"""

import fnmatch
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    from_csv,
    inline,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    url_decode,
    when,
    xxhash64,
)

from aerotally.filesystem import FileSystem
from aerotally.functions.fields import is_blank
from aerotally.operators.broadcast import broadcast_if_small
from aerotally.schema import FLIGHT_COLUMNS, LINE_TABLE_SCHEMA, RAW_POSITIONS, RAW_WIDTH

# Columns are read by position, so header names and extra trailing columns are ignored.
_RAW_SCHEMA = ", ".join(f"_c{position} string" for position in range(RAW_WIDTH))
_CLEANED_SCHEMA = ", ".join(f"{name} string" for name in FLIGHT_COLUMNS)
_CSV_DIALECT = {"escape": '"'}


@dataclass(frozen=True)
class StreamOptions:
    """Micro-batch size limits for reading a source as a stream."""

    bytes_per_batch: int = 256 << 30
    files_per_batch: int | None = None

    def options(self) -> dict[str, object]:
        # By default Spark ignores new files timestamped more than a week before the latest one.
        base_options = {"maxFileAge": "36500d"}
        if self.files_per_batch is not None:
            return base_options | {"maxFilesPerTrigger": self.files_per_batch}
        return base_options | {"maxBytesPerTrigger": self.bytes_per_batch}


@dataclass(frozen=True)
class SourceSnapshot:
    """A snapshot of a source's files, for jobs that process each file once.

    ``listing`` has a ``file`` column: the full path for a folder, or the name for a line table.
    ``read`` returns the rows for a subset of the listing; in a folder, only those files are opened.
    """

    listing: DataFrame
    read: Callable[[DataFrame], DataFrame]


def open_files(
    spark: SparkSession,
    path: str,
    kind: str,
    schema: str,
    follow: StreamOptions | None,
    **options: object,
) -> DataFrame:
    """Load the files at ``path`` in the format ``kind``, as a stream if ``follow`` is given."""
    if follow is None:
        return spark.read.load(path, kind, schema, **options)
    if FileSystem(spark, path).is_file(path):
        # Streaming sources accept only directories and globs, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.load(path, kind, schema, **follow.options(), **options)


def read_flight_lines(
    spark: SparkSession,
    source: str,
    pattern: str = "*",
    follow: StreamOptions | None = None,
) -> DataFrame:
    """Read ``file_name`` and ``line`` from headerless files whose names match ``pattern``.

    Patterns may use ``*``, ``?`` and ``[...]``.
    """
    if not _is_line_table(source):
        files = open_files(
            spark, source, "text", "line string", follow, pathGlobFilter=pattern
        )
        return _lines_with_file_name(files)
    lines = open_files(spark, source, "parquet", LINE_TABLE_SCHEMA, follow)
    if pattern != "*":
        lines = lines.filter(col("file_name").rlike(rf"\A{fnmatch.translate(pattern)}"))
    return lines.select("file_name", "line")


def read_raw_fields(
    spark: SparkSession,
    source: str,
    suffix: str = "",
    follow: StreamOptions | None = None,
) -> DataFrame:
    """Read ``file_name`` and the ten flight fields as strings from raw ``*<suffix>.csv`` files.

    Each file's first line is skipped regardless of content, as are blank lines. Empty and missing
    fields are null.
    """
    if not _is_line_table(source):
        options = {"pathGlobFilter": _raw_pattern(suffix)}
        return _parse_raw_files(
            open_files(spark, source, "text", "line string", follow, **options)
        )
    lines = open_files(spark, source, "parquet", LINE_TABLE_SCHEMA, follow)
    data_lines = lines.filter(
        col("file_name").endswith(f"{suffix}.csv") & is_data_line()
    )
    return with_raw_fields(data_lines).select("file_name", *FLIGHT_COLUMNS)


def snapshot_flight_files(
    spark: SparkSession, source: str, pattern: str = "*"
) -> SourceSnapshot:
    """Return a snapshot of the input files for :func:`read_flight_lines`."""
    if _is_line_table(source):
        return _snapshot_table(read_flight_lines(spark, source, pattern))
    return _snapshot_folder(spark, source, pattern, _lines_with_file_name)


def snapshot_raw_files(
    spark: SparkSession, source: str, suffix: str = ""
) -> SourceSnapshot:
    """Return a snapshot of the input files for :func:`read_raw_fields`."""
    if _is_line_table(source):
        lines = read_flight_lines(spark, source).filter(
            col("file_name").endswith(f"{suffix}.csv")
        )
        return SourceSnapshot(
            _snapshot_table(lines).listing,
            _snapshot_table(read_raw_fields(spark, source)).read,
        )
    return _snapshot_folder(spark, source, _raw_pattern(suffix), _parse_raw_files)


def is_data_line() -> Column:
    """Build a predicate that excludes headers and blank lines from a raw line table."""
    return (col("line_no") != 1) & ~is_blank(col("line"))


def with_raw_fields(lines: DataFrame) -> DataFrame:
    """Parse the raw CSV row in ``line`` and add the ten flight fields as string columns."""
    parsed = lines.withColumn("_raw", from_csv("line", _RAW_SCHEMA, _CSV_DIALECT))
    # The one-element generator keeps the optimizer from parsing the line again for each filter.
    return parsed.select(
        *lines.columns, inline(array(struct(*_flight_fields("_raw."))))
    )


def read_cleaned_fields(
    spark: SparkSession, folder: str, follow: StreamOptions | None = None
) -> DataFrame:
    """Read the ten flight fields as strings from cleaned CSV output, handling quoted values."""
    return open_files(spark, folder, "csv", _CLEANED_SCHEMA, follow, **_CSV_DIALECT)


def read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name``, ``line`` and ``place``, a sort key for input order."""
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    lines = spark.read.schema("line string").text(path)
    return lines.select(_file_name(), position.alias("place"), "line")


def _snapshot_table(df: DataFrame) -> SourceSnapshot:
    def read(files: DataFrame) -> DataFrame:
        return df.join(
            broadcast_if_small(files.toDF("file_name")), "file_name", "left_semi"
        )

    return SourceSnapshot(df.select(col("file_name").alias("file")).distinct(), read)


def _snapshot_folder(
    spark: SparkSession,
    folder: str,
    pattern: str,
    parse_fn: Callable[[DataFrame], DataFrame],
) -> SourceSnapshot:
    def read(files: DataFrame) -> DataFrame:
        # Collecting is safe: Spark needs the path list on the driver to plan any scan.
        paths = [_escape_glob(path) for (path,) in files.collect()]
        return parse_fn(spark.read.load(paths, "text", "line string"))

    entries = spark.read.load(folder, "binaryFile", pathGlobFilter=pattern)
    return SourceSnapshot(entries.select(col("path").alias("file")), read)


def _lines_with_file_name(files: DataFrame) -> DataFrame:
    return files.select(_file_name(), "line")


def _parse_raw_files(files: DataFrame) -> DataFrame:
    lines = files.select(_file_name(), "line", _is_first_line().alias("is_first"))
    data_lines = lines.filter(~col("is_first") & ~is_blank(col("line")))
    return with_raw_fields(data_lines).select("file_name", *FLIGHT_COLUMNS)


def _is_first_line() -> Column:
    """Flag the first line of each file in a text scan. Supports streaming DataFrames.

    Spark does not expose line numbers, but a task reads its splits in order, so a file's first
    line is the first row of its split at offset zero. Only one integer per line is sent to Python.
    """

    @arrow_udf("boolean")
    def is_file_start(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = np.zeros(1, np.int64)
        for batch in batches:
            hashes = np.concatenate([previous_hash, batch.to_numpy()])
            yield pa.array((hashes[1:] != hashes[:-1]) & (hashes[1:] != 0))
            previous_hash = hashes[-1:]

    is_first_split = col("_metadata.file_block_start") == 0
    path_hash = xxhash64("_metadata.file_path").bitwiseOR(1)
    return is_file_start.asNondeterministic()(
        when(is_first_split, path_hash).otherwise(0)
    )


def _raw_pattern(suffix: str) -> str:
    return f"*{_escape_glob(suffix)}.csv"


def _escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` matches literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", text)


def _is_line_table(source: str) -> bool:
    return source.rstrip("/").endswith(".parquet")


def _flight_fields(prefix: str = "") -> list[Column]:
    positions = zip(FLIGHT_COLUMNS, RAW_POSITIONS, strict=True)
    return [col(f"{prefix}_c{position}").alias(name) for name, position in positions]


def _file_name() -> Column:
    """Return the decoded source file name, which Spark reports percent-encoded."""
    name = col("_metadata.file_name")
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name.contains("%"), decoded).otherwise(name).alias("file_name")
