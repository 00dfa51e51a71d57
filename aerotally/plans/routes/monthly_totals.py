"""Monthly route totals, updated incrementally from new flight files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aerotally.functions.clock import month_start
from aerotally.functions.numbers import mean_per_flight
from aerotally.operators.filters import has_values
from aerotally.operators.records import parse_lines
from aerotally.operators.totals import delay_totals
from aerotally.schema import ROUTE
from aerotally.sinks.ledger import open_delivery
from aerotally.sinks.table import Batch, Table
from aerotally.sources.dataset import read_flights, table_path
from aerotally.sources.files import SourceSnapshot, snapshot_flight_files
from aerotally.workspace import scratch_folder

_KEYS = ("month", *ROUTE)
_COUNTS = ("history_flights", "new_flights")


class MonthlyRouteTotals:
    """Arrival delay counts and sums per month and route, partitioned by month at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = Table(spark, path, _KEYS, date_column="month")

    def add_history(self, flights: DataFrame) -> None:
        """Backfill totals from historical flights. Once committed, further calls are no-ops."""
        self._table.add(_totals(flights, "history_flights"), Batch("history", 0))

    def add_delivery(
        self, snapshot: SourceSnapshot, max_files: int | None = None
    ) -> None:
        """Merge new flight files, or the first ``max_files`` of them, into the monthly totals."""
        new_lines, batch = open_delivery(snapshot, self._table, max_files)
        self._table.add(_totals(parse_lines(new_lines), "new_flights"), batch)

    def read(self) -> DataFrame:
        mean = mean_per_flight(
            "total_arr_delay", col("history_flights") + col("new_flights")
        )
        return self._table.read().withColumn("mean_arr_delay", mean)


def merge_route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill monthly route totals, then merge the flight files in two incremental batches.

    The first batch ingests half of the files and the second ingests the rest.
    """
    totals = MonthlyRouteTotals(spark, scratch_folder(spark, "route_totals"))
    totals.add_history(read_flights(spark, data_dir))
    snapshot = snapshot_flight_files(spark, table_path(data_dir, "flight_lines"))
    totals.add_delivery(snapshot, max_files=(snapshot.listing.count() + 1) // 2)
    totals.add_delivery(snapshot)
    return totals.read()


def _totals(flights: DataFrame, count_column: str) -> DataFrame:
    arrivals_df = flights.filter(has_values("arr_delay")).withColumn(
        "month", month_start("dep_date")
    )
    counts = (
        (col("flights") * int(name == count_column)).alias(name) for name in _COUNTS
    )
    return delay_totals(arrivals_df, _KEYS, "arr_delay").select(
        *_KEYS, *counts, "total_arr_delay"
    )
