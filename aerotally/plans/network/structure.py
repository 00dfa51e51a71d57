"""Airport centrality and connected components of the route network."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count

from aerotally.functions.clock import month_start
from aerotally.operators.filters import has_values
from aerotally.operators.graph import connected_components, pagerank
from aerotally.schema import ROUTE
from aerotally.sources.dataset import read_flights


def monthly_pagerank(flights: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each airport's PageRank per month, with routes weighted by flight count."""
    routes = (
        flights.filter(has_values("dep_date") & (col("origin") != col("dest")))
        .groupBy(month_start("dep_date").alias("month"), *ROUTE)
        .agg(count("*").alias("weight"))
    )
    return pagerank(routes, ["month"], iterations)


def carrier_components(flights: DataFrame) -> DataFrame:
    """Find the connected components of each carrier's monthly network, with their sizes."""
    graph_keys = ["carrier", "month"]
    routes = flights.filter(has_values("dep_date", "carrier", *ROUTE)).select(
        "carrier", month_start("dep_date").alias("month"), *ROUTE
    )
    size = count("*").over(Window.partitionBy(*graph_keys, "component"))
    return connected_components(routes, graph_keys).withColumn("component_size", size)


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's monthly PageRank in the route network."""
    return monthly_pagerank(read_flights(spark, data_dir))


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of each carrier's monthly network."""
    return carrier_components(read_flights(spark, data_dir))
