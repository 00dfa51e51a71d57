"""Incremental naive Bayes model of late arrivals, based on outcome counts.

Counts are additive, so training batch by batch gives the same model as training on all data at once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, ln, when

from aerotally.models.late_arrival import SCHEDULE_FEATURES
from aerotally.operators.broadcast import broadcast_if_small
from aerotally.workspace import materialize

COUNT_KEYS = ("feature", "value")

# Constant feature shared by all flights. Its counts give the base rate of late arrivals.
_OVERALL = "overall"

# Pseudocount, in flights, that smooths each feature value's late rate towards the base rate.
_PRIOR_FLIGHTS = 50


def count_outcomes(schedule_counts: DataFrame, step_col: str) -> DataFrame:
    """Count ``flights`` and ``late_flights`` per step and feature value of ``aggregate_schedules``."""
    features, copies = _features(), col("copies")
    late_copies = copies * col("late").cast("int")
    return (
        schedule_counts.withColumns(features)
        .unpivot([step_col, "late", "copies"], list(features), *COUNT_KEYS)
        .groupBy(step_col, *COUNT_KEYS)
        .agg(F.sum(copies).alias("flights"), F.sum(late_copies).alias("late_flights"))
    )


def score_incrementally(
    schedule_counts: DataFrame, step_col: str, outcome_counts: DataFrame
) -> DataFrame:
    """Add each row's ``probability`` of being late, using only counts from earlier steps.

    ``outcome_counts`` holds the :func:`count_outcomes` of ``schedule_counts``, plus any historical
    counts with a null step. Unseen feature values fall back to the base rate.
    """
    step_window = Window.partitionBy(*COUNT_KEYS).orderBy(step_col)
    preceding_window = step_window.rowsBetween(Window.unboundedPreceding, -1)
    history = outcome_counts.withColumns(
        {c: F.sum(c).over(preceding_window) for c in ("flights", "late_flights")}
    )
    flights = col("flights")
    late_flights = col("late_flights")
    is_overall = col("feature") == _OVERALL
    base_rate = F.max(when(is_overall, (late_flights + 1) / (flights + 2))).over(
        Window.partitionBy(step_col)
    )
    smoothed_rate = (late_flights + _PRIOR_FLIGHTS * base_rate) / (
        flights + _PRIOR_FLIGHTS
    )
    weight = when(is_overall, _log_odds(base_rate)).otherwise(
        _log_odds(smoothed_rate) - _log_odds(base_rate)
    )
    weights = history.fillna(0).select(step_col, *COUNT_KEYS, weight.alias("weight"))
    weights = broadcast_if_small(materialize(weights))

    scored = schedule_counts.withColumn("log_odds", lit(0.0))
    for name, value in _features().items():
        scored = (
            scored.withColumns({"feature": lit(name), "value": value})
            .join(weights, [step_col, *COUNT_KEYS])
            .withColumn("log_odds", col("log_odds") + col("weight"))
            .drop("weight")
        )
    probability = 1 / (1 + exp(-col("log_odds")))
    return scored.select(*schedule_counts.columns, probability.alias("probability"))


def _features() -> dict[str, Column]:
    return {_OVERALL: lit("")} | {
        name: col(name).cast("string") for name in SCHEDULE_FEATURES
    }


def _log_odds(probability: Column) -> Column:
    return ln(probability / (1 - probability))
