"""Flight filters for missing values and calendar years."""

import datetime
from enum import StrEnum
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from aerotally.functions.numbers import is_finite
from aerotally.schema import DELAY_COLUMNS, FLIGHT_COLUMNS


class MissingPolicy(StrEnum):
    """How a ranking handles flights with missing values."""

    COMPLETE = "complete"
    """Keep only flights with all ten columns populated, even those the ranking does not read."""

    MEASURE = "measure"
    """Keep flights that have a value for the delay being averaged."""

    KEEP = "keep"
    """Keep all flights, so that a group with no delay values is retained with a null mean."""


def has_values(*columns: str) -> Column:
    """Return whether all the given flight columns are non-null and, for delays, finite."""
    checks = (
        is_finite(c) if c in DELAY_COLUMNS else col(c).isNotNull() for c in columns
    )
    return reduce(and_, checks)


def is_complete() -> Column:
    """Return whether all ten flight columns are populated."""
    return has_values(*FLIGHT_COLUMNS)


def apply_missing_policy(
    flights: DataFrame, policy: MissingPolicy, measure: str
) -> DataFrame:
    """Filter to the flights that ``policy`` includes when averaging ``measure``."""
    match MissingPolicy(policy):
        case MissingPolicy.COMPLETE:
            return flights.filter(is_complete())
        case MissingPolicy.MEASURE:
            return flights.filter(has_values(measure))
        case MissingPolicy.KEEP:
            return flights


def filter_by_year(flights: DataFrame, year: int) -> DataFrame:
    """Filter flights to one year, allowing predicate pushdown and partition pruning."""
    in_year = col("dep_date").between(
        datetime.date(year, 1, 1), datetime.date(year, 12, 31)
    )
    if "dep_year" in flights.columns:
        in_year &= col("dep_year") == year
    return flights.filter(in_year)
