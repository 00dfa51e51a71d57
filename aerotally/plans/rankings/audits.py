"""Reconciliation of served and exported per-airport rankings against the flight data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, sort_array, struct, when

from aerotally.operators.totals import union_all
from aerotally.plans.rankings.by_airport import rank_by_airport
from aerotally.plans.rankings.dumps import parse_rank_text
from aerotally.schema import AIRPORT_RANKINGS, AirportRanking
from aerotally.sinks.text import write_rank_text
from aerotally.sources.dataset import read_flights, read_table
from aerotally.sources.files import read_lines_with_position
from aerotally.workspace import materialize, scratch_folder


def audit_lists(
    stored: DataFrame, computed: DataFrame, ranking: AirportRanking
) -> DataFrame:
    """Compare the stored and computed serving rows of ``ranking`` for each airport."""
    stored, computed = (
        df.select("airport", struct(ranking.column).alias(side))
        for df, side in ((stored, "stored"), (computed, "computed"))
    )
    actual = col("stored")[ranking.column]
    expected = col("computed")[ranking.column]
    status = (
        when(isnull("stored"), "missing")
        .when(isnull("computed"), "orphaned")
        .when(actual == expected, "current")
        .when(sort_array(actual) == sort_array(expected), "reordered")
        .otherwise("drifted")
    )
    return stored.join(computed, "airport", "full").select(
        lit(ranking.name).alias("ranking"),
        "airport",
        actual.alias("stored_codes"),
        expected.alias("computed_codes"),
        status.alias("status"),
    )


def audit_text_round_trip(
    lists: DataFrame, ranking: AirportRanking, output: str
) -> DataFrame:
    """Round-trip ``lists`` through text in ``output`` and return ``lost`` and ``invented`` rows.

    Rank text is parsed as fixed-width fields, so a code like ``Z7 (1)`` is read back as a
    different carrier, and a four-letter airport code as a different airport.
    """
    lists = materialize(lists)
    write_rank_text(lists, ranking.column, output)
    loaded = parse_rank_text(
        read_lines_with_position(lists.sparkSession, output).select("line"), ranking
    )
    differences = {"lost": lists.exceptAll(loaded), "invented": loaded.exceptAll(lists)}
    return union_all(
        df.select(
            lit(ranking.name).alias("ranking"),
            "airport",
            col(ranking.column).alias("codes"),
            lit(diff_type).alias("fate"),
        )
        for diff_type, df in differences.items()
    )


def rank_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile both ranking serving tables against lists recomputed from the flights."""
    flights = read_flights(spark, data_dir)
    return union_all(
        audit_lists(
            read_table(spark, data_dir, f"stored_{ranking.name}_ranks"),
            rank_by_airport(flights, ranking),
            ranking,
        )
        for ranking in AIRPORT_RANKINGS
    )


def rank_text_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving rows that loading the rankings from rank text would lose or corrupt."""
    flights = read_flights(spark, data_dir)
    return union_all(
        audit_text_round_trip(
            rank_by_airport(flights, ranking), ranking, scratch_folder(spark, "text")
        )
        for ranking in AIRPORT_RANKINGS
    )
