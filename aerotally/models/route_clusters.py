"""K-means clustering of routes by traffic, delay rate and time of day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, ln

from aerotally.operators.filters import has_values
from aerotally.schema import LATE_MINUTES, ROUTE
from aerotally.sources.dataset import read_flights
from aerotally.workspace import materialize

_NOON = 1200


def build_route_features(flights: DataFrame) -> DataFrame:
    """Compute each route's departure count and its shares of late and morning departures."""
    return (
        flights.filter(has_values(*ROUTE, "dep_time", "dep_delay"))
        .groupBy(*ROUTE)
        .agg(
            count("*").alias("flights"),
            avg((col("dep_delay") >= LATE_MINUTES).cast("int")).alias("late_share"),
            avg((col("dep_time") < _NOON).cast("int")).alias("morning_share"),
        )
    )


def assign_clusters(
    routes: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Add a k-means ``cluster`` to :func:`build_route_features` output, on standardized features."""
    routes = materialize(routes)
    if routes.drop(*ROUTE).distinct().count() < 2:
        return routes.withColumn("cluster", lit(0))
    assembler = VectorAssembler(
        inputCols=["size", "late_share", "morning_share"], outputCol="traits"
    )
    features = assembler.transform(routes.withColumn("size", ln("flights")))
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    features = scaler.fit(features).transform(features)
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
    )
    return kmeans.fit(features).transform(features).select(*routes.columns, "cluster")


def cluster_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all routes into six clusters by traffic, delay rate and time of day."""
    return assign_clusters(build_route_features(read_flights(spark, data_dir)))
