"""Match a table of two-leg trip requests to their best flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aerotally.functions.numbers import finite_or_null
from aerotally.operators.multisets import multiset_join
from aerotally.plans.itineraries.legs import (
    DEFAULT_RULES,
    STOPOVER_KEYS,
    TripRules,
    select_best_legs,
    first_legs,
    second_legs,
)
from aerotally.sources.dataset import read_flights, read_table
from aerotally.workspace import materialize

_TRIP_KEYS = ["dep_date", "origin", "via", "dest"]
_DETAIL_COLUMNS = ("carrier", "flight_num", "dep_time", "dep_delay", "arr_time")


def answer_requests(
    requests: DataFrame, flights: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Join requests to all their best leg pairs; unmatched ones get one row with ``found`` false.

    Trips are deduplicated before matching, and legs are paired only for requested trips.
    """
    flights = flights.withColumn("dep_delay", finite_or_null("dep_delay"))
    legs = materialize(select_best_legs(flights, rules, _DETAIL_COLUMNS))
    keyed_requests = requests.withColumn("dep_date", col("start_date"))
    trips = materialize(keyed_requests.select(_TRIP_KEYS).distinct())

    matched_legs, leg_cols = [], []
    leg_specs = (
        (1, first_legs(legs), "origin"),
        (2, second_legs(legs, rules.gap_days), "dest"),
    )
    for leg_num, leg_df, endpoint in leg_specs:
        renames = {
            name: f"leg{leg_num}_{name}" for name in (*_DETAIL_COLUMNS, "arr_delay")
        }
        matched_legs.append(
            materialize(
                trips.join(
                    leg_df.withColumnsRenamed(renames), [*STOPOVER_KEYS, endpoint]
                )
            )
        )
        leg_cols += renames.values()

    total_delay = col("leg1_arr_delay") + col("leg2_arr_delay")
    return keyed_requests.join(
        multiset_join(*matched_legs, _TRIP_KEYS), _TRIP_KEYS, "left"
    ).select(
        "request_id",
        "start_date",
        *_TRIP_KEYS[1:],
        total_delay.isNotNull().alias("found"),
        *leg_cols,
        total_delay.alias("total_arr_delay"),
    )


def answer_trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best 2008 flight pairs for each requested trip, with their times and delays."""
    requests = read_table(spark, data_dir, "trip_requests")
    return answer_requests(requests, read_flights(spark, data_dir))
