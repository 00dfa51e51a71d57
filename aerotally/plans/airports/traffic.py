"""Traffic growth per airport and traffic distribution across airports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
    year,
)

from aerotally.functions.clock import month_number, month_start
from aerotally.operators.filters import has_values
from aerotally.operators.ranking import rank_within
from aerotally.operators.totals import traffic_totals
from aerotally.sinks.table import Table
from aerotally.sources.dataset import read_flights
from aerotally.workspace import scratch_folder

# 2^13 registers: at most 8 KB per sketch, and a standard error of about 1.2%.
_SKETCH_BITS = 13


def monthly_growth(flights: DataFrame) -> DataFrame:
    """Compute each airport's monthly traffic, share, year-over-year growth and running total."""
    with_month = flights.filter(has_values("dep_date")).withColumn(
        "month", month_start("dep_date")
    )
    airport_window = Window.partitionBy("airport").orderBy(month_number("month"))
    count = col("flights")
    prior_year_count = F.sum(count).over(airport_window.rangeBetween(-12, -12))
    return traffic_totals(with_month, "month").select(
        "month",
        "airport",
        count,
        (count / F.sum(count).over(Window.partitionBy("month"))).alias("share"),
        prior_year_count.alias("flights_year_before"),
        (count / prior_year_count).alias("growth"),
        F.sum(count).over(airport_window).alias("flights_to_date"),
    )


def fit_power_law(flights: DataFrame) -> DataFrame:
    """Regress log traffic on log rank for each year and compute the top ten airports' share."""
    with_year = flights.filter(has_values("dep_date")).withColumn(
        "year", year("dep_date")
    )
    count = col("flights")
    ranked = traffic_totals(with_year, "year").withColumn(
        "rank", rank_within(["year"], [-count])
    )
    log_traffic, log_rank = ln(count), ln("rank")
    return (
        ranked.groupBy("year")
        .agg(
            F.count("*").alias("airports"),
            regr_slope(log_traffic, log_rank).alias("slope"),
            regr_intercept(log_traffic, log_rank).alias("intercept"),
            regr_r2(log_traffic, log_rank).alias("r_squared"),
            (F.sum(when(col("rank") <= 10, count)) / F.sum(count)).alias(
                "top_ten_share"
            ),
            (F.min(count) < F.max(count)).alias("_varies"),
        )
        .filter("_varies")
        .drop("_varies")
    )


def build_service_sketches(flights: DataFrame) -> DataFrame:
    """Compute the flight count and a HyperLogLog sketch of services per airport and month."""
    service_key = concat_ws(" ", "flight_num", "carrier")
    return (
        flights.filter(has_values("dep_date", "origin", "carrier", "flight_num"))
        .groupBy(col("origin").alias("airport"), month_start("dep_date").alias("month"))
        .agg(
            F.count("*").alias("flights"),
            hll_sketch_agg(service_key, _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_services_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct services per airport for each month, each year and overall (``all``)."""
    periods = [
        date_format("month", "yyyy-MM"),
        date_format("month", "yyyy"),
        lit("all"),
    ]
    return (
        sketches.withColumn("period", explode(array(*periods)))
        .groupBy("airport", "period")
        .agg(
            F.sum("flights").alias("flights"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("services"),
        )
    )


def airport_traffic_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airport's monthly traffic, traffic share and year-over-year growth."""
    return monthly_growth(read_flights(spark, data_dir))


def airport_popularity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how closely each year's airport traffic follows a power law of rank."""
    return fit_power_law(read_flights(spark, data_dir))


def approx_distinct_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct services per origin airport from stored monthly sketches."""
    sketch_table = Table(
        spark, scratch_folder(spark, "service_summaries"), ["airport", "month"]
    )
    sketch_table.overwrite(build_service_sketches(read_flights(spark, data_dir)))
    return estimate_services_by_period(sketch_table.read())
