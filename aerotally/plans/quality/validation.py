"""Validation of the flight table against the rules that the jobs rely on."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from aerotally.functions.clock import is_valid_clock, weekday
from aerotally.functions.numbers import finite_or_null, is_finite
from aerotally.operators.filters import has_values
from aerotally.schema import FLIGHT_COLUMNS, FLIGHT_KEY
from aerotally.sinks.table import Table
from aerotally.sources.dataset import read_flights
from aerotally.workspace import scratch_folder

_AIRPORT_CODE_PATTERN = r"\A[A-Z]{3}\z"
_CARRIER_CODE_PATTERN = r"\A[A-Z0-9]{2}\z"


def rules() -> dict[str, Column]:
    """Return the violation condition for each rule. A null result is not a violation."""
    origin, dest = col("origin"), col("dest")
    return {
        "missing_field": greatest(*(isnull(name) for name in FLIGHT_COLUMNS)),
        "wrong_weekday": col("day_of_week") != weekday("dep_date"),
        "bad_airport": ~origin.rlike(_AIRPORT_CODE_PATTERN)
        | ~dest.rlike(_AIRPORT_CODE_PATTERN),
        "bad_carrier": ~col("carrier").rlike(_CARRIER_CODE_PATTERN),
        "same_airport": origin == dest,
        "bad_clock": ~is_valid_clock("dep_time") | ~is_valid_clock("arr_time"),
        "bad_delay": ~is_finite("dep_delay") | ~is_finite("arr_delay"),
    }


def validate_and_quarantine(
    flights: DataFrame, passed: Table, quarantine: Table
) -> DataFrame:
    """Write valid flights to ``passed`` and invalid ones, with ``broken_rules``, to ``quarantine``.

    Returns violation counts per rule and for ``any`` rule, computed from the written tables.
    """
    checks = rules()
    is_invalid = greatest(lit(False), *checks.values())
    violations = array_compact(
        array(*(when(check, name) for name, check in checks.items()))
    )
    passed.overwrite(flights.filter(~is_invalid))
    quarantine.overwrite(
        flights.filter(is_invalid).withColumn("broken_rules", violations)
    )

    written = quarantine.read().unionByName(passed.read(), allowMissingColumns=True)
    counts = written.agg(
        count("*").alias("checked"),
        *(
            count_if(array_contains("broken_rules", name)).alias(name)
            for name in checks
        ),
        count("broken_rules").alias("any"),
    )
    by_rule = counts.unpivot("checked", [*checks, "any"], "rule", "violations")
    return by_rule.select("rule", "violations", "checked")


def find_duplicates(flights: DataFrame) -> DataFrame:
    """Find duplicate flight keys, counting total (``copies``) and distinct (``versions``) rows."""
    versions = flights.filter(has_values(*FLIGHT_KEY)).groupBy(*FLIGHT_COLUMNS).count()
    return (
        versions.groupBy(*FLIGHT_KEY)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            F.min(finite_or_null("arr_delay")).alias("min_arr_delay"),
            F.max(finite_or_null("arr_delay")).alias("max_arr_delay"),
        )
        .filter(col("copies") > 1)
    )


def validate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights that violate each validation rule."""
    folder = scratch_folder(spark, "validation")
    passed = Table(spark, f"{folder}/passed")
    quarantine = Table(spark, f"{folder}/quarantine")
    return validate_and_quarantine(read_flights(spark, data_dir), passed, quarantine)


def repeated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate flights, distinguishing exact duplicates from conflicting versions."""
    return find_duplicates(read_flights(spark, data_dir))
