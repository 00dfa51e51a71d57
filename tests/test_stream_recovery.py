"""Test that streaming jobs match a clean run after out-of-order input, restarts and batch replay.

Jobs run through the CLI, and their output tables are compared with the reports' reference SQL.
"""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aerotally.plain_sql import expand_placeholders
from aerotally.schema import CARRIERS, DESTINATIONS, ROUTE_DELAY_TABLE
from aerotally.sinks.table import Table
from aerotally.sources.dataset import table_path
from aerotally.streaming.bursts import read_bursts
from tests.support import assert_same_rows, read_lines, rows, run_sql, write_lines


class CrashRecoveryHarness:
    """Runs a job on two input batches, then restarts it as if it crashed before the last commit."""

    def __init__(self, spark, cli, data_dir: str, work_dir: Path) -> None:
        self.spark = spark
        self.cli = cli
        self.data_dir = data_dir
        self.folder = work_dir
        self.inbox = work_dir / "inbox"
        self.out = work_dir / "out"
        self.side = work_dir / "side"
        self.history = table_path(data_dir, "flights")
        self.inbox.mkdir()

    def run(
        self, *command: object, deliver: Callable[[int], None] | None = None
    ) -> None:
        command = (
            *command,
            "--checkpoint",
            self.folder / "progress",
            "--until-caught-up",
        )
        for batch_id in (0, 1):
            (deliver or self.deliver_messages)(batch_id)
            self.cli(*command)
        for commits_dir in (self.folder / "progress").rglob("commits"):
            (commits_dir / "1").unlink()
            (commits_dir / ".1.crc").unlink()
        self.cli(*command)

    def deliver_messages(self, batch_id: int) -> None:
        self.deliver_rows("flight_messages", self.inbox, batch_id)

    def deliver_rows(self, table_name: str, target_dir: Path, batch_id: int) -> None:
        target_dir.mkdir(exist_ok=True)
        source_table = pq.read_table(table_path(self.data_dir, table_name))
        pq.write_table(source_table[batch_id::2], target_dir / f"{batch_id}.parquet")

    def deliver_files(self, table_name: str, target_dir: Path, batch_id: int) -> None:
        query = f"SELECT file_name, list(line ORDER BY line_no) FROM {table_name} GROUP BY ALL"
        for file_name, lines in rows(run_sql(self.data_dir, query))[batch_id::2]:
            write_lines(target_dir / file_name, lines)

    def table(self, table_dir: Path):
        return Table(self.spark, str(table_dir)).read()

    def expect(self, actual_df, expected_sql: str) -> None:
        """Assert that ``actual_df`` matches ``expected_sql`` on the columns the query returns."""
        expected = run_sql(self.data_dir, expand_placeholders(expected_sql))
        assert expected.num_rows > 0
        assert_same_rows(actual_df.select(*expected.schema.names), expected)


@pytest.fixture
def drill(spark, cli, messy_data, tmp_path):
    return CrashRecoveryHarness(spark, cli, messy_data, tmp_path)


@pytest.mark.parametrize(
    ("command", "statement"),
    [
        ("live-carriers", "${stream_carrier_rank}"),
        ("live-hourly", "${stream_hourly_airport_traffic}"),
        ("live-latest", "${stream_latest_flights}"),
        ("live-snapshots", "${stream_leaderboard_snapshots}"),
        ("live-weekly", "${stream_sliding_carrier_rank}"),
    ],
)
def test_single_table_jobs(drill, command, statement):
    drill.run(command, drill.inbox, drill.out)
    drill.expect(drill.table(drill.out), statement)


def test_airport_leaderboard_unions_two_sources(drill):
    def write_input_batch(batch_id):
        drill.deliver_messages(batch_id)
        drill.deliver_files("flight_lines", drill.side, batch_id)

    drill.run(
        "live-airports",
        drill.inbox,
        drill.out,
        "--files",
        drill.side,
        deliver=write_input_batch,
    )
    drill.expect(drill.table(drill.out), "${stream_airport_traffic_union}")


SERVING_RANKINGS_SQL = """
    SELECT airport, list(item ORDER BY rank) AS {0}_rank FROM (${{stream_all_reports}})
    WHERE report = '{0}s_by_airport' GROUP BY airport
"""
SERVING_ROUTES_SQL = """
    SELECT airport AS source, item AS destination,
           printf('%.4f', value)::DECIMAL(18, 4) AS mean_arrival_delay
    FROM (${stream_all_reports}) WHERE report = 'route_mean_delay'
"""


def test_airport_rankings(drill):
    drill.run("live-lists", "destination", drill.inbox, drill.out)
    drill.expect(
        drill.table(drill.out / DESTINATIONS.table),
        SERVING_RANKINGS_SQL.format("destination"),
    )


def test_route_delays(drill):
    drill.run("live-routes", drill.inbox, drill.out)
    drill.expect(drill.table(drill.out / ROUTE_DELAY_TABLE), SERVING_ROUTES_SQL)


def test_all_reports(drill):
    drill.run("live-reports", drill.inbox, drill.out, drill.side)
    for ranking in (CARRIERS, DESTINATIONS):
        drill.expect(
            drill.table(drill.out / ranking.table),
            SERVING_RANKINGS_SQL.format(ranking.name),
        )
    drill.expect(drill.table(drill.out / ROUTE_DELAY_TABLE), SERVING_ROUTES_SQL)
    drill.expect(drill.table(drill.side / "carriers"), "${stream_carrier_rank}")
    top_airports_sql = "SELECT rank, airport, flights FROM (${stream_airport_traffic})"
    drill.expect(drill.table(drill.side / "airports"), top_airports_sql)


def test_file_totals_do_not_reread_processed_files(drill):
    def write_input_batch(batch_id):
        for processed_file in drill.inbox.iterdir():
            processed_file.write_text("")
        drill.deliver_files("flight_lines", drill.inbox, batch_id)

    drill.run("live-file-totals", drill.inbox, drill.out, deliver=write_input_batch)
    drill.expect(
        drill.table(drill.out),
        """SELECT origin, carrier, count(*) AS flights, avg(dep_delay) AS mean_dep_delay
           FROM (${line_records}) WHERE origin IS NOT NULL AND carrier IS NOT NULL GROUP BY ALL""",
    )


def test_raw_route_delays_from_file_source(drill, sample_data):
    drill.data_dir = sample_data
    write_input_batch = partial(drill.deliver_files, "ontime_raw", drill.inbox)
    check_raw_route_delays(drill, drill.inbox, write_input_batch)


def test_raw_route_delays_from_line_table(drill):
    source_path = drill.folder / "raw.parquet"
    check_raw_route_delays(
        drill, source_path, partial(drill.deliver_rows, "ontime_raw", source_path)
    )


def check_raw_route_delays(harness, source_path, deliver):
    harness.run(
        "live-raw-routes", source_path, harness.side, harness.out, deliver=deliver
    )
    harness.expect(harness.table(harness.out), "${stream_raw_to_route_delay}")
    cleaned_flights = run_sql(harness.data_dir, expand_placeholders("${clean_flights}"))
    assert len(read_lines(harness.side)) == cleaned_flights.num_rows


def test_archive_and_quarantine(drill):
    drill.run("live-archive", drill.inbox, drill.out, drill.side)
    drill.expect(drill.spark.read.parquet(str(drill.out)), "${stream_decode_messages}")
    drill.expect(
        drill.spark.read.parquet(str(drill.side)),
        """SELECT flight_messages.*, status FROM flight_messages
           JOIN (${stream_decode_messages}) USING (msg_partition, msg_offset)
           WHERE status IN ('empty', 'malformed')""",
    )


def test_deduplication(drill):
    drill.run("live-dedup", drill.inbox, drill.out, drill.side)
    totals_df = drill.table(drill.side).selectExpr(
        "*", "total_arr_delay / reports AS mean_arr_delay"
    )
    drill.expect(totals_df, "${stream_dedup_carrier_delay}")
    drill.expect(
        drill.table(drill.out),
        """SELECT DISTINCT encode(line) AS msg_value FROM (${message_records})
           WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL""",
    )


def test_daily_delays_and_late_arriving_messages(drill):
    drill.run("live-daily", drill.inbox, drill.out, drill.side)
    drill.expect(drill.table(drill.out), "${stream_daily_airport_delay}")
    drill.expect(
        drill.table(drill.side),
        """SELECT msg_partition, msg_offset, encode(line) AS msg_value FROM (${message_records})
           WHERE make_timestamp(epoch_us(msg_time))::DATE > dep_date + 7
             AND origin IS NOT NULL AND dep_delay IS NOT NULL""",
    )


def test_delay_bursts(drill):
    drill.run("live-bursts", drill.inbox, drill.out)
    drill.expect(read_bursts(drill.spark, str(drill.out)), "${stream_delay_bursts}")


def test_percentiles_of_small_groups_are_exact(drill):
    drill.run("live-percentiles", drill.inbox, drill.out)
    drill.expect(
        drill.table(drill.out),
        """SELECT origin AS airport, count(*) AS flights,
                  quantile_disc(dep_delay, 0.5) AS p50, quantile_disc(dep_delay, 0.9) AS p90
           FROM (${message_records})
           WHERE origin IS NOT NULL AND dep_delay IS NOT NULL GROUP BY ALL""",
    )


def test_backfilled_ranking(drill):
    drill.run("live-backfilled", drill.history, drill.inbox, drill.out)
    drill.expect(drill.table(drill.out), "${stream_backfill_carrier_rank}")


def test_itineraries(drill):
    drill.run("live-itineraries", drill.inbox, drill.out)
    drill.expect(
        drill.table(drill.out / "itineraries"), "${stream_two_leg_itineraries}"
    )


def test_alerts(drill):
    drill.run("live-alerts", drill.history, drill.inbox, drill.out)
    drill.expect(drill.spark.read.parquet(str(drill.out)), "${stream_delay_alerts}")


def test_predictions_reuse_saved_model(drill):
    drill.run("live-predictions", drill.history, drill.inbox, drill.side, drill.out)
    drill.expect(
        drill.spark.read.parquet(str(drill.out)),
        "SELECT msg_partition, msg_offset FROM (${message_records}) WHERE dep_delay IS NOT NULL",
    )
    assert len(list(drill.side.glob("rows_*"))) == 1


def test_online_model_trains_on_and_scores_each_flight_once(drill):
    drill.run("live-model", drill.inbox, drill.side, drill.out)
    labelled_sql = """FROM (${message_records})
        WHERE COLUMNS('^(dep_date|carrier|origin|dest|dep_time|arr_delay)$') IS NOT NULL"""
    drill.expect(
        drill.table(drill.side).filter("feature = 'carrier'"),
        f"""SELECT carrier AS value, count(*) AS flights,
                   count(*) FILTER (arr_delay >= 15) AS late_flights {labelled_sql} GROUP BY ALL""",
    )
    scored_count_df = drill.table(drill.out).selectExpr("sum(flights) AS flights")
    drill.expect(scored_count_df, f"SELECT count(*) AS flights {labelled_sql}")
