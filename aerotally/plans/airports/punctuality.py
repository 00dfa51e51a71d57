"""Airport profiles, disruption streaks and punctuality subtotals."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_format,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from aerotally.functions.clock import month_start
from aerotally.functions.numbers import finite_or_null, mean_per_flight, sum_minutes
from aerotally.operators.filters import has_values
from aerotally.operators.quantiles import exact_median
from aerotally.operators.ranking import rank_within
from aerotally.operators.totals import merge_totals
from aerotally.schema import LATE_MINUTES
from aerotally.sources.dataset import read_flights
from aerotally.workspace import materialize

_DIMENSIONS = ("month", "carrier", "origin")


def profile_airports(flights: DataFrame) -> DataFrame:
    """Summarize each airport's traffic, connectivity, mean delays, best carrier and destination.

    A single scan pre-aggregates flights by route and carrier. Each aggregate is then unpivoted
    into three facets: carriers by origin, destinations by origin and arrivals by destination.
    """
    route_carrier_totals = flights.groupBy("origin", "dest", "carrier").agg(
        F.count("*").alias("flights"),
        *(
            F.count(finite_or_null(delay)).alias(f"{delay}_count")
            for delay in ("dep_delay", "arr_delay")
        ),
        *(
            sum_minutes(finite_or_null(delay)).alias(f"{delay}_sum")
            for delay in ("dep_delay", "arr_delay")
        ),
    )
    facets = route_carrier_totals.selectExpr(
        "flights",
        """stack(3,
            'carrier',     origin, carrier, dep_delay_count, dep_delay_sum,
            'destination', origin, dest,    dep_delay_count, dep_delay_sum,
            'arrival',     dest,   NULL,    arr_delay_count, arr_delay_sum
        ) AS (facet, airport, code, measured, total)""",
    )
    totals = merge_totals(
        facets.filter(has_values("airport")), ["airport", "facet", "code"]
    )
    totals = totals.withColumn("mean", mean_per_flight("total", "measured"))

    def when_facet(facet: str, value: Column) -> Column:
        return when(col("facet") == facet, value)

    def flight_count(facet: str) -> Column:
        return F.sum(when_facet(facet, col("flights")).otherwise(0))

    def mean_delay(facet: str) -> Column:
        total = when_facet(facet, col("total"))
        count = when_facet(facet, col("measured"))
        return mean_per_flight(sum_minutes(total), F.sum(count))

    def least_delayed_code(facet: str) -> Column:
        return F.min(
            when_facet(facet, when(has_values("mean", "code"), struct("mean", "code")))
        )["code"]

    return totals.groupBy("airport").agg(
        flight_count("carrier").alias("departures"),
        flight_count("arrival").alias("arrivals"),
        F.count(when_facet("destination", col("code"))).alias("destinations"),
        F.count(when_facet("carrier", col("code"))).alias("carriers"),
        mean_delay("carrier").alias("mean_dep_delay"),
        mean_delay("arrival").alias("mean_arr_delay"),
        least_delayed_code("carrier").alias("best_carrier"),
        least_delayed_code("destination").alias("best_destination"),
    )


def find_disruption_streaks(flights: DataFrame) -> DataFrame:
    """Find streaks of days on which most of an airport's departures were late or cancelled."""
    on_time_count = count_if(finite_or_null("dep_delay") < LATE_MINUTES)
    disrupted_days = (
        flights.filter(has_values("origin", "dep_date"))
        .groupBy(col("origin").alias("airport"), "dep_date")
        .agg(
            F.count("*").alias("flights"),
            (F.count("*") - on_time_count).alias("disrupted"),
            F.max(finite_or_null("dep_delay")).alias("max_dep_delay"),
        )
        .filter(col("disrupted") * 2 > col("flights"))
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    streak_id = unix_date("dep_date") - rank_within(["airport"], ["dep_date"])
    return (
        disrupted_days.withColumn("_spell", streak_id)
        .groupBy("airport", "_spell")
        .agg(
            F.min("dep_date").alias("first_day"),
            F.max("dep_date").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.sum("flights").alias("flights"),
            F.sum("disrupted").alias("disrupted"),
            F.max("max_dep_delay").alias("max_dep_delay"),
        )
        .drop("_spell")
    )


def build_punctuality_cube(flights: DataFrame) -> DataFrame:
    """Build a cube of arrival punctuality, with exact medians, over month, carrier and origin.

    A single scan builds a delay histogram; only the histogram is replicated per grouping set.
    """
    delay = col("arr_delay")
    frequency = col("copies")
    histogram = materialize(
        flights.filter(has_values("dep_date", "carrier", "origin"))
        .withColumns(
            {"month": month_start("dep_date"), "arr_delay": finite_or_null("arr_delay")}
        )
        .groupBy(*_DIMENSIONS, delay)
        .agg(F.count("*").alias("copies"))
        .withColumn("month", date_format("month", "yyyy-MM"))
    )
    grouping_sets = [
        s
        for size in range(len(_DIMENSIONS) + 1)
        for s in combinations(_DIMENSIONS, size)
    ]
    expanded = histogram.select(
        inline(array(*map(_grouping_key, grouping_sets))), delay, frequency
    )
    keys = ["level", *_DIMENSIONS]
    arrival_count = F.sum(when(delay.isNotNull(), frequency).otherwise(0))
    counts = expanded.groupBy(*keys).agg(
        F.sum(frequency).alias("flights"),
        arrival_count.alias("arrived"),
        F.sum(when(delay >= LATE_MINUTES, frequency).otherwise(0)).alias("late"),
        mean_per_flight(sum_minutes(delay, times=frequency), arrival_count).alias(
            "mean_arr_delay"
        ),
    )
    medians = exact_median(
        expanded.filter(delay.isNotNull()), keys, "arr_delay", "median_arr_delay"
    )
    return counts.join(medians, keys, "left")


def airport_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airport's traffic, connectivity, delays, best carrier and best destination."""
    return profile_airports(read_flights(spark, data_dir))


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaks of days on which most of an airport's departures were late or cancelled."""
    return find_disruption_streaks(read_flights(spark, data_dir))


def delay_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report punctuality by month, carrier and origin, with all subtotals and the grand total."""
    return build_punctuality_cube(read_flights(spark, data_dir))


def _grouping_key(subset: tuple[str, ...]) -> Column:
    """Build the key for the grouping set ``subset``, rolling other dimensions up to ``all``."""
    values = (
        (col(name) if name in subset else lit("all")).alias(name)
        for name in _DIMENSIONS
    )
    return struct(lit(",".join(subset) or "total").alias("level"), *values)
