"""Forecast each airport's mean departure delay one day ahead."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofweek,
    isnull,
    lit,
    try_divide,
    unix_date,
)

from aerotally.models.training import FIRST_SCORED_YEAR, is_training_date
from aerotally.operators.filters import has_values
from aerotally.operators.totals import merge_totals, delay_totals
from aerotally.sources.dataset import read_flights
from aerotally.workspace import materialize

# Lookback windows, in days, over which deviations from the baseline delay are computed.
_RECENT_DAYS = (1, 3, 14)

# Shrink small-sample means towards the baseline with a prior worth this many flights.
_PRIOR_FLIGHTS = 20

_FEATURES = [
    "network_weekday",
    *(f"{scope}_{days}d" for scope in ("airport", "network") for days in _RECENT_DAYS),
]


def forecast_delays(
    flights: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Return daily mean departure delay and its forecast per airport, from ``first_scored_year``.

    The forecast is the airport's baseline plus a weighted sum of recent deviations from baseline,
    both at the airport and across the network. Features use only prior days, and the weights are
    fitted on the years before ``first_scored_year``.
    """
    departed = flights.filter(has_values("dep_delay")).withColumnRenamed(
        "origin", "airport"
    )
    daily = materialize(delay_totals(departed, ["airport", "dep_date"], "dep_delay"))
    is_training = is_training_date(first_scored_year)
    features = _with_airport_history(
        daily.join(_compute_network_history(daily), "dep_date")
    )
    features = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        materialize(features)
    )

    training = features.filter(is_training).withColumn(
        "label", col("mean_dep_delay") - col("level")
    )
    scored = features.filter(~is_training)
    if training.isEmpty():
        scored = scored.withColumn("prediction", lit(0.0))
    else:
        model = LinearRegression(weightCol="flights", regParam=0.01).fit(training)
        scored = model.transform(scored)
    forecast = (col("level") + col("prediction")).alias("forecast")
    return scored.select("airport", "dep_date", "flights", "mean_dep_delay", forecast)


def forecast_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead forecasts of each airport's mean departure delay from 2009 onwards."""
    return forecast_delays(read_flights(spark, data_dir))


def _compute_network_history(daily: DataFrame) -> DataFrame:
    """Compute the network-wide historical baseline delay and recent deviations for each date.

    The windows run over one row per calendar day.
    """
    totals = merge_totals(
        daily.select("dep_date", "flights", "total_dep_delay"), ["dep_date"]
    )
    by_day = Window.partitionBy(isnull("dep_date")).orderBy(unix_date("dep_date"))
    by_weekday = Window.partitionBy(dayofweek("dep_date")).orderBy(
        unix_date("dep_date")
    )
    baseline = coalesce(try_divide(*_trailing_totals(by_day)), lit(0.0))
    return totals.select(
        "dep_date",
        baseline.alias("network_level"),
        _smoothed_excess_delay(*_trailing_totals(by_weekday), baseline).alias(
            "network_weekday"
        ),
        *(
            _smoothed_excess_delay(*_trailing_totals(by_day, n), baseline).alias(
                f"network_{n}d"
            )
            for n in _RECENT_DAYS
        ),
    )


def _with_airport_history(daily: DataFrame) -> DataFrame:
    """Add the airport's baseline delay (``level``) and its recent deviations from that baseline."""
    by_day = Window.partitionBy("airport").orderBy(unix_date("dep_date"))
    network_baseline = col("network_level")
    baseline = network_baseline + _smoothed_excess_delay(
        *_trailing_totals(by_day), network_baseline
    )
    deviations = {
        f"airport_{n}d": _smoothed_excess_delay(*_trailing_totals(by_day, n), baseline)
        for n in _RECENT_DAYS
    }
    return daily.withColumns({"level": baseline, **deviations})


def _trailing_totals(
    window: WindowSpec, days: int | None = None
) -> tuple[Column, Column]:
    """Sum delay minutes and flights over the preceding ``days``, or all prior days by default."""
    frame = window.rangeBetween(-days if days else Window.unboundedPreceding, -1)
    return F.sum("total_dep_delay").over(frame), F.sum("flights").over(frame)


def _smoothed_excess_delay(
    total_delay: Column, num_flights: Column, baseline: Column
) -> Column:
    return coalesce(
        (total_delay - num_flights * baseline) / (num_flights + _PRIOR_FLIGHTS),
        lit(0.0),
    )
