"""Ranking text dumps from earlier runs: parsing, upserts and change history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from aerotally.functions.rank_text import (
    build_insert_statement,
    extract_airport,
    extract_codes,
    contains_airport,
)
from aerotally.operators.ordered import with_preceding_aggregates
from aerotally.operators.ranking import SortOrder, top_k_per_group
from aerotally.operators.totals import union_all
from aerotally.plans.rankings.publishing import read_rank_tables
from aerotally.schema import AIRPORT_RANKINGS, CARRIERS, DESTINATIONS, AirportRanking
from aerotally.sinks.serving import ServingStore, create_scratch_store
from aerotally.sources.dataset import read_table
from aerotally.workspace import materialize, scratch_folder


def parse_rank_text(lines: DataFrame, ranking: AirportRanking) -> DataFrame:
    """Parse each ``line`` into an ``airport`` and its list, skipping lines without an airport."""
    return _with_list(_with_airport(lines), ranking)


def write_insert_script(
    lines: DataFrame,
    order: SortOrder,
    ranking: AirportRanking,
    output: str,
    table: str | None = None,
) -> DataFrame:
    """Write one insert statement per ranking line and return the parsed rows with their statements.

    Read in file name order, the files in the new folder ``output`` list statements in ``order``.
    ``table`` may be keyspace-qualified, and defaults to the ranking's serving table.
    """
    statement = build_insert_statement(table or ranking.table, ranking.column)
    parse_rank_text(lines.orderBy(*order), ranking).select(statement).write.text(output)
    return parse_rank_text(lines, ranking).withColumn("statement", statement)


def upsert_dumps(
    dumps: DataFrame, ranking: AirportRanking, store: ServingStore
) -> DataFrame:
    """Upsert the last list from each airport's latest run and return the ``run_id`` of each."""
    latest = materialize(_get_latest_lists(dumps, ranking, per=["airport"]))
    store.upsert(ranking.table, latest.select("airport", ranking.column))
    return latest.select(lit(ranking.name).alias("ranking"), "airport", "run_id")


def build_list_history(
    dumps: DataFrame, ranking: AirportRanking, block_size: int = 4096
) -> DataFrame:
    """Build an SCD Type 2 history with one row per airport and range of runs with the same list.

    The number of runs is unbounded, so an airport's runs are processed in blocks of ``block_size``.
    """
    run_id = col("run_id")
    codes = col(ranking.column)
    snapshots = _get_latest_lists(dumps, ranking, per=["run_id", "airport"])
    snapshots = materialize(snapshots.select("airport", run_id, codes))
    numbered = with_preceding_aggregates(
        snapshots,
        ["airport"],
        run_id,
        block_size,
        previous=(F.max, struct(run_id, codes)),
        runs_before=(F.sum, lit(1)),
    )
    changes = numbered.filter(~codes.eqNullSafe(col("previous")[ranking.column]))
    changes = changes.drop("previous").fillna(0, ["runs_before"])
    versions = with_preceding_aggregates(
        changes,
        ["airport"],
        -run_id,
        block_size,
        following=(F.min, struct(run_id, "runs_before")),
    )
    run_counts = snapshots.groupBy("airport").agg(count("*").alias("all_runs"))
    return versions.join(run_counts, "airport").select(
        "airport",
        run_id.alias("from_run"),
        col("following.run_id").alias("to_run"),
        codes,
        (coalesce("following.runs_before", "all_runs") - col("runs_before")).alias(
            "runs"
        ),
    )


def load_carrier_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the carrier ranking dumps to serving rows and insert statements."""
    return _load_ranks(spark, data_dir, CARRIERS)


def load_destination_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the destination ranking dumps to serving rows and insert statements."""
    return _load_ranks(spark, data_dir, DESTINATIONS)


def upsert_rank_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog of ranking dumps and return both ranking serving tables."""
    store = create_scratch_store(
        spark, data_dir, *(ranking.table for ranking in AIRPORT_RANKINGS)
    )
    runs = [
        upsert_dumps(_read_dumps(spark, data_dir, r), r, store)
        for r in AIRPORT_RANKINGS
    ]
    return read_rank_tables(store).join(union_all(runs), ["ranking", "airport"], "left")


def rank_dump_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each airport's carrier ranking across all dumps."""
    return build_list_history(_read_dumps(spark, data_dir, CARRIERS), CARRIERS)


def _with_airport(lines: DataFrame) -> DataFrame:
    line = col("line")
    return lines.filter(contains_airport(line)).withColumn(
        "airport", extract_airport(line)
    )


def _with_list(lines: DataFrame, ranking: AirportRanking) -> DataFrame:
    codes = extract_codes(col("line"), ranking.code_width)
    return lines.withColumn(ranking.column, codes).drop("line")


def _get_latest_lists(
    dumps: DataFrame, ranking: AirportRanking, per: Sequence[str]
) -> DataFrame:
    """Select the latest line in each group, then parse the lists of only those lines."""
    latest_first = [-col("run_id"), -col("line_no")]
    return _with_list(
        top_k_per_group(_with_airport(dumps), per, latest_first, 1), ranking
    )


def _read_dumps(
    spark: SparkSession, data_dir: str, ranking: AirportRanking
) -> DataFrame:
    return read_table(spark, data_dir, f"{ranking.name}_rank_dumps")


def _load_ranks(
    spark: SparkSession, data_dir: str, ranking: AirportRanking
) -> DataFrame:
    dumps = _read_dumps(spark, data_dir, ranking)
    output = scratch_folder(spark, "inserts")
    return write_insert_script(dumps, ["run_id", "line_no"], ranking, output)
