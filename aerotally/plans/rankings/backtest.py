"""Backtest of whether an airport's top-ranked codes go on to have lower departure delays."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from aerotally.functions.clock import month_start
from aerotally.functions.numbers import mean_per_flight, sum_minutes
from aerotally.operators.broadcast import broadcast_if_small
from aerotally.operators.filters import has_values
from aerotally.operators.ranking import top_k_per_group
from aerotally.operators.totals import delay_totals
from aerotally.schema import AIRPORT_RANKINGS, LIST_LENGTH
from aerotally.sources.dataset import read_flights
from aerotally.workspace import materialize

_ITEM_KEYS = ["ranking", "origin", "code"]
_LIST_KEYS = ["ranking", "origin", "month"]


def backtest(flights: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Rank codes on all prior months and report their performance per ranking, month and rank.

    A code ``wins`` at an airport if its mean delay that month is strictly below that of the
    airport's other flights. All steps use monthly totals from a single scan of the flights.
    """
    codes = (struct(lit(r.name), col(r.item).alias("code")) for r in AIRPORT_RANKINGS)
    departed = flights.filter(has_values("dep_delay")).withColumn(
        "month", month_start("dep_date")
    )
    exploded = departed.select("*", inline(array(*codes)).alias("ranking", "code"))
    monthly = materialize(delay_totals(exploded, [*_ITEM_KEYS, "month"], "dep_delay"))

    def mean_over(window: WindowSpec) -> Column:
        return mean_per_flight(
            sum_minutes("total_dep_delay", window), F.sum("flights").over(window)
        )

    prior_months = (
        Window.partitionBy(_ITEM_KEYS)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    airport_window = Window.partitionBy(_LIST_KEYS)
    has_other_flights = col("flights") < F.sum("flights").over(airport_window)
    # A code's mean is below that of the other flights if and only if it is below the overall mean.
    is_below_mean = col("mean_dep_delay") < mean_over(airport_window)
    scored = (
        _fill_missing_months(monthly)
        .withColumn("record", mean_over(prior_months))
        .withColumns(
            {"compared": has_other_flights, "wins": has_other_flights & is_below_mean}
        )
        .filter(has_values("record"))
    )
    return (
        top_k_per_group(scored, _LIST_KEYS, ["record", "code"], k)
        .groupBy("ranking", "month", "rank")
        .agg(
            count("*").alias("airports"),
            coalesce(F.sum("flights"), lit(0)).alias("flights"),
            mean_per_flight(sum_minutes("total_dep_delay"), F.sum("flights")).alias(
                "mean_dep_delay"
            ),
            count_if("compared").alias("compared"),
            count_if("wins").alias("wins"),
        )
    )


def backtest_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the per-airport carrier and destination rankings by month and rank."""
    return backtest(read_flights(spark, data_dir))


def _fill_missing_months(monthly: DataFrame) -> DataFrame:
    """Expand each item to its ranking's months since it first appeared; gaps get null totals."""
    calendar = monthly.groupBy("ranking").agg(collect_set("month").alias("months"))
    since_first = F.filter("months", lambda month: month >= col("first"))
    return (
        monthly.groupBy(_ITEM_KEYS)
        .agg(F.min("month").alias("first"))
        .join(broadcast_if_small(calendar), "ranking")
        .select(*_ITEM_KEYS, explode(since_first).alias("month"))
        .join(monthly, [*_ITEM_KEYS, "month"], "left")
    )
