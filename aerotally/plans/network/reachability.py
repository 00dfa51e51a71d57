"""Airport reachability over any number of connections: minimum hops and earliest arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, year

from aerotally.functions.clock import clock_minute, is_valid_clock, landing_minute
from aerotally.operators.broadcast import broadcast_if_small
from aerotally.operators.filters import has_values
from aerotally.operators.graph import shortest_paths, hop_counts
from aerotally.schema import ROUTE
from aerotally.sources.dataset import read_flights
from aerotally.workspace import materialize_columnar


def yearly_hops(flights: DataFrame) -> DataFrame:
    """Compute the minimum hop count between each pair of connected airports, per year."""
    routes = flights.filter(has_values("dep_date", *ROUTE)).select(
        year("dep_date").alias("year"), *ROUTE
    )
    return hop_counts(routes, ["year"])


def earliest_arrivals(
    flights: DataFrame, hub: str | None = None, min_connection_minutes: int = 45
) -> DataFrame:
    """Find each airport's earliest scheduled arrival from ``hub``, using each date's flights.

    ``hub`` defaults to the airport with the most departures.
    """
    timetable = materialize_columnar(
        flights.filter(
            has_values("dep_date", *ROUTE)
            & is_valid_clock("dep_time")
            & is_valid_clock("arr_time")
        )
        .groupBy("dep_date", *ROUTE, clock_minute("dep_time").alias("leaves"))
        .agg(
            F.min(landing_minute()).alias("arrival_minute"), count("*").alias("flights")
        )
    )
    if hub is None:
        hub = _busiest_origin(timetable)
    departures = timetable.filter(col("dest") != hub).withColumnRenamed(
        "dest", "airport"
    )

    def find_connections(arrivals: DataFrame) -> DataFrame:
        ready_times = arrivals.select(
            "dep_date",
            col("airport").alias("origin"),
            (col("arrival_minute") + min_connection_minutes).alias("ready"),
        )
        candidates = departures.join(
            broadcast_if_small(ready_times), ["dep_date", "origin"]
        )
        return candidates.filter(col("leaves") >= col("ready"))

    direct = departures.filter(col("origin") == hub)
    return shortest_paths(
        direct, ["dep_date", "airport"], "arrival_minute", find_connections
    )


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of flights between each pair of connected airports, per year."""
    return yearly_hops(read_flights(spark, data_dir))


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest arrival at each airport from the busiest airport, per day."""
    return earliest_arrivals(read_flights(spark, data_dir))


def _busiest_origin(timetable: DataFrame) -> str | None:
    departures = timetable.groupBy("origin").agg(F.sum("flights").alias("flights"))
    busiest = departures.orderBy(desc("flights"), "origin").first()
    return busiest.origin if busiest else None
