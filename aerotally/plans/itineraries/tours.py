"""Multi-leg tours that alternate between morning and afternoon flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, struct, when

from aerotally.operators.totals import union_all
from aerotally.plans.itineraries.legs import (
    AFTERNOON,
    DEFAULT_RULES,
    MORNING,
    TripRules,
    min_delay_per_slot,
)
from aerotally.sources.dataset import read_flights
from aerotally.workspace import materialize


def least_delayed_tours(
    flights: DataFrame, rules: TripRules = DEFAULT_RULES, max_legs: int = 6
) -> DataFrame:
    """Find the least delayed tour per start date, origin and leg count from 2 to ``max_legs``.

    Uses dynamic programming from the last leg backwards: the best n-leg tour is a first leg plus
    the best (n - 1)-leg tour from its destination. Each iteration keeps one row per airport, day
    and daypart, so each leg joins to a single row regardless of the number of possible tours.
    """
    if max_legs < 2:
        raise ValueError(f"a tour has at least 2 legs, not {max_legs}")
    slot_delays = materialize(min_delay_per_slot(flights, rules))
    tours = _select_best_tours(
        slot_delays.withColumns({"total": col("arr_delay"), "final_dest": col("dest")})
    )
    results = []
    for num_legs in range(2, max_legs + 1):
        onward_tours = tours.select(
            date_sub("dep_date", rules.gap_days).alias("dep_date"),
            col("origin").alias("dest"),
            when(col("daypart") == MORNING, AFTERNOON)
            .otherwise(MORNING)
            .alias("daypart"),
            "total",
            "final_dest",
        )
        candidates = slot_delays.join(onward_tours, ["dep_date", "dest", "daypart"])
        tours = materialize(
            _select_best_tours(
                candidates.withColumn("total", col("arr_delay") + col("total"))
            )
        )
        results.append(
            tours.filter(col("daypart") == MORNING).withColumn("legs", lit(num_legs))
        )
    return union_all(results).select(
        "dep_date",
        "origin",
        "legs",
        col("total").alias("total_arr_delay"),
        "final_dest",
    )


def multi_leg_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the least delayed tours of two to six legs per origin and start date in 2008."""
    return least_delayed_tours(read_flights(spark, data_dir))


def _select_best_tours(tours: DataFrame) -> DataFrame:
    keys = ["dep_date", "origin", "daypart"]
    best = F.min(struct("total", "final_dest")).alias("best")
    return tours.groupBy(*keys).agg(best).select(*keys, "best.*")
