"""Small flight samples for trial runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, xxhash64

from aerotally.operators.broadcast import broadcast_if_small
from aerotally.operators.filters import has_values
from aerotally.operators.ranking import top_k_per_group
from aerotally.sinks.table import Table
from aerotally.sources.dataset import read_flights
from aerotally.workspace import materialize, scratch_folder


def sample_per_carrier(
    flights: DataFrame, row_id: Column, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` random flights per carrier, adding the carrier's total as ``population``.

    Each row's sort key is a hash of ``seed`` and its unique ``row_id``. The lowest keys are
    selected, so the sample is deterministic across partitionings and task retries. Rows with high
    keys are filtered out before the shuffle: the threshold keeps ``2 * size + 200`` rows per
    carrier on average, and the probability of keeping fewer than ``size`` is below e^-100.
    """
    valid_flights = flights.filter(has_values("carrier"))
    carrier_counts = materialize(
        valid_flights.groupBy("carrier").agg(count("*").alias("population"))
    )
    sort_key = xxhash64(lit(seed), row_id) / 2.0**64 + 0.5
    candidates = (
        valid_flights.withColumn("_ticket", sort_key)
        .join(broadcast_if_small(carrier_counts), "carrier")
        .filter(col("_ticket") * col("population") <= 2 * size + 200)
    )
    sample = top_k_per_group(candidates, ["carrier"], ["_ticket"], size)
    return sample.select(*flights.columns, "population")


def write_carrier_sample(
    flights: DataFrame, output: str, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Write a sample of each carrier's arrived flights; ``flights`` must be read from Parquet."""
    # File names repeat across partition directories, and paths change when the table is moved.
    row_id = xxhash64(
        "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
    )
    table = Table(flights.sparkSession, output)
    table.overwrite(
        sample_per_carrier(flights.filter(has_values("arr_delay")), row_id, size, seed)
    )
    return table.read()


def sampled_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's mean arrival delay from a random sample of 1,000 of its flights."""
    sample = write_carrier_sample(
        read_flights(spark, data_dir), scratch_folder(spark, "sample")
    )
    return sample.groupBy("carrier").agg(
        F.max("population").alias("flights"),
        count("*").alias("sampled"),
        avg("arr_delay").alias("sample_mean"),
    )


def trial_flight_subset(
    spark: SparkSession, data_dir: str, size: int = 10_000
) -> DataFrame:
    """Return any ``size`` flights with a known departure delay; tasks stop reading at the limit."""
    return read_flights(spark, data_dir).filter(has_values("dep_delay")).limit(size)
