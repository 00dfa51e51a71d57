"""Test helpers for building small inputs and comparing results."""

import datetime as dt
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from aerotally.operators.records import parse_lines
from aerotally.schema import FLIGHT_COLUMNS, FLIGHT_TYPES, RAW_POSITIONS

# Synthetic flights with a tie for the best leg (10, 11), a departure at noon (13), missing delays
# (22, 23), a return flight (24), a leap day (25) and a connection across a year boundary (30, 31).
FLIGHT_LINES = [
    "4,2008-02-28,AA,10,CMI,ORD,0700,-2.00,0800,-5.00",
    "4,2008-02-28,UA,11,CMI,ORD,1159,4.00,1300,-5.00",
    "4,2008-02-28,DL,12,CMI,ORD,0900,4.00,1000,9.00",
    "4,2008-02-28,AA,13,CMI,ORD,1200,0.00,1300,-30.00",
    "6,2008-03-01,AA,20,ORD,LAX,1201,10.00,1500,3.00",
    "6,2008-03-01,UA,21,ORD,LAX,1800,20.00,2100,12.00",
    "6,2008-03-01,DL,22,ORD,LAX,1900,110.00,2200,false",
    "6,2008-03-01,WN,23,ORD,DFW,1400,false,1600,false",
    "6,2008-03-01,UA,24,ORD,CMI,1500,30.00,1600,0.00",
    "5,2008-02-29,AA,25,ORD,LAX,1300,0.00,1600,-20.00",
    "2,2008-12-30,AA,30,LAX,DFW,0800,1.00,1300,1.00",
    "4,2009-01-01,AA,31,DFW,ORD,1400,2.00,1600,2.00",
]

BASE_TIMESTAMP = dt.datetime(2008, 3, 1, 12, tzinfo=dt.UTC)

_ARROW_TYPES = {
    "int": pa.int32(),
    "date": pa.date32(),
    "string": pa.utf8(),
    "double": pa.float64(),
}
_LINES_SCHEMA = {"file_name": pa.utf8(), "line_no": pa.int64(), "line": pa.utf8()}
_DUMPS_SCHEMA = {"run_id": pa.int64(), "line_no": pa.int64(), "line": pa.utf8()}
_TABLE_SCHEMAS = {
    "flights": {name: _ARROW_TYPES[dtype] for name, dtype in FLIGHT_TYPES.items()},
    "ontime_raw": _LINES_SCHEMA,
    "flight_lines": _LINES_SCHEMA,
    "flight_messages": {
        "msg_offset": pa.int64(),
        "msg_partition": pa.int64(),
        "msg_time": pa.timestamp("us", "UTC"),
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
    },
    "trip_requests": {"request_id": pa.int64(), "start_date": pa.date32()}
    | dict.fromkeys(["origin", "via", "dest"], pa.utf8()),
    "carrier_rank_dumps": _DUMPS_SCHEMA,
    "destination_rank_dumps": _DUMPS_SCHEMA,
    "stored_carrier_ranks": {"airport": pa.utf8(), "carrier_rank": pa.list_(pa.utf8())},
    "stored_destination_ranks": {
        "airport": pa.utf8(),
        "destination_rank": pa.list_(pa.utf8()),
    },
    "stored_route_delays": {
        "source": pa.utf8(),
        "destination": pa.utf8(),
        "mean_arrival_delay": pa.decimal128(18, 4),
    },
}


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> str:
    """Write ``rows`` as a Parquet file with the schema of the dataset table ``name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(_TABLE_SCHEMAS[name], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(_TABLE_SCHEMAS[name])), path)
    return str(path)


def write_dataset(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a dataset with the given rows per table; unspecified tables are empty."""
    for name in _TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_lines(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def read_lines(folder: Path) -> list[str]:
    """Read all lines from the part files in a Spark output directory, in file name order."""
    return "".join(
        part.read_text() for part in sorted(folder.glob("part-*"))
    ).splitlines()


@contextmanager
def unreadable(folder: Path) -> Iterator[None]:
    """Temporarily corrupt the Parquet files under ``folder`` to verify that they are not read."""
    original_contents = {file: file.read_bytes() for file in folder.rglob("*.parquet")}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"made-up garbage")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def make_raw_line(fields: Sequence[str], width: int = 44) -> str:
    """Build a raw CSV line from the ten ``fields``, with a quoted comma in every unused column."""
    cells = ['"Springfield, ""East"""'] * width
    for position, field in zip(RAW_POSITIONS, fields, strict=True):
        needs_quotes = any(char.isalpha() or char in ',"' for char in field)
        cells[position] = (
            '"' + field.replace('"', '""') + '"' if needs_quotes else field
        )
    return ",".join(cells)


def write_raw_file(path: Path, flight_lines: Iterable[str], width: int = 44) -> None:
    """Write a raw CSV file that produces ``flight_lines`` when cleaned."""
    header = ",".join(f'"Column{index}"' for index in range(width))
    rows = (
        make_raw_line(line.replace("false", "").split(","), width)
        for line in flight_lines
    )
    write_lines(path, [header, *rows])


class MessageLog:
    """Directory-backed message log; each call to :meth:`send` appends one Parquet file."""

    def __init__(self, folder: Path) -> None:
        self.path = str(folder)
        self._folder = folder
        self._sent = 0

    def send(
        self, lines: Sequence[str | None], times: Sequence[dt.datetime] | None = None
    ) -> None:
        timestamped_lines = zip(
            lines, times or [BASE_TIMESTAMP] * len(lines), strict=True
        )
        messages = [
            (offset, 0, timestamp, None, None if line is None else line.encode())
            for offset, (line, timestamp) in enumerate(timestamped_lines, self._sent)
        ]
        write_table(
            self._folder / f"{self._sent:06d}.parquet", "flight_messages", messages
        )
        self._sent += len(lines)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def create_flights_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    parsed_df = parse_lines(
        create_df(spark, [(line,) for line in lines], "line string")
    )
    return parsed_df.select(*FLIGHT_COLUMNS)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against a dataset's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in _TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect ``result`` as sorted tuples, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
        for c in table
    ]
    records = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(records, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point error."""
    found, wanted = rows(actual), rows(expected)
    assert actual.schema.names == expected.schema.names, actual.schema.names
    assert len(found) == len(wanted), f"{len(found)} rows instead of {len(wanted)}"
    for found_row, wanted_row in zip(found, wanted, strict=True):
        assert all(
            map(_values_match, found_row, wanted_row)
        ), f"{found_row} instead of {wanted_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted and type(found) is type(wanted)


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (1, value)
