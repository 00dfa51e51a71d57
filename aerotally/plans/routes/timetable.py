"""Infer each service's seasons and operating weekdays from reported flights."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    date_diff,
    date_from_unix_date,
    lag,
    sequence,
    size,
    sort_array,
    transform,
    unix_date,
)

from aerotally.functions.clock import is_valid_clock, weekday
from aerotally.operators.filters import has_values
from aerotally.schema import ROUTE
from aerotally.sinks.table import Table
from aerotally.sources.dataset import read_flights
from aerotally.workspace import scratch_folder

_ENTRY_KEYS = ("carrier", "flight_num", *ROUTE, "dep_time", "arr_time")
_DAYS_PER_WEEK = 7


def find_seasons(flights: DataFrame) -> DataFrame:
    """Group each timetable entry's dates into seasons, splitting on gaps longer than a week.

    ``unreported_days`` counts the dates in a season that fall on an operating weekday but have no
    flight record. Dates are deduplicated first, so an entry's window has at most one row per day.
    """
    has_schedule = (
        has_values("dep_date", *_ENTRY_KEYS)
        & is_valid_clock("dep_time")
        & is_valid_clock("arr_time")
    )
    entry_window = Window.partitionBy(*_ENTRY_KEYS).orderBy("dep_date")
    is_new_season = (
        date_diff("dep_date", lag("dep_date").over(entry_window)) > _DAYS_PER_WEEK
    )
    epoch_days = sequence(unix_date("first_date"), unix_date("last_date"))
    calendar_weekdays = transform(
        epoch_days, lambda day: weekday(date_from_unix_date(day))
    )
    scheduled_days = F.filter(
        calendar_weekdays, lambda day: array_contains("weekdays", day)
    )
    return (
        flights.filter(has_schedule)
        .select(*_ENTRY_KEYS, "dep_date")
        .distinct()
        .withColumn("season", count_if(is_new_season).over(entry_window))
        .groupBy(*_ENTRY_KEYS, "season")
        .agg(
            F.min("dep_date").alias("first_date"),
            F.max("dep_date").alias("last_date"),
            count("*").cast("int").alias("days"),
            sort_array(collect_set(weekday("dep_date"))).alias("weekdays"),
        )
        .withColumn("unreported_days", size(scheduled_days) - col("days"))
        .drop("season")
    )


def store_timetable(flights: DataFrame, output_path: str) -> Table:
    """Overwrite the table at ``output_path`` with the result of :func:`find_seasons`."""
    table = Table(flights.sparkSession, output_path)
    table.overwrite(find_seasons(flights))
    return table


def rebuild_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each service's seasons, operating weekdays and count of unreported days."""
    return store_timetable(
        read_flights(spark, data_dir), scratch_folder(spark, "timetable")
    ).read()
