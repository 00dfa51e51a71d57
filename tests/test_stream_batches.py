"""Tests for streaming queries across micro-batches."""

import datetime as dt
import os
import signal
import threading
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from aerotally.cli.streams import run_until_stopped
from aerotally.operators.records import decode_messages
from aerotally.plans.itineraries.upkeep import ItineraryStore
from aerotally.plans.rankings.by_airport import rank_by_airport
from aerotally.schema import CARRIERS
from aerotally.sinks.leaderboard import Leaderboard
from aerotally.sinks.serving import ParquetStore
from aerotally.sinks.table import Table
from aerotally.sources.files import StreamOptions, read_flight_lines, read_raw_fields
from aerotally.sources.messages import read_log_stream
from aerotally.streaming.airport_activity import start_finalized_hourly_delays
from aerotally.streaming.arriving_files import (
    start_departure_totals,
    start_raw_route_delays,
)
from aerotally.streaming.bursts import read_bursts, start_delay_bursts
from aerotally.streaming.itineraries import start_itineraries
from aerotally.streaming.leaderboards import (
    start_airport_leaderboard,
    start_carrier_leaderboard,
)
from aerotally.streaming.runner import StreamRun, stream_session
from aerotally.streaming.scoring import start_online_model
from aerotally.streaming.serving import start_airport_lists, start_route_delays
from tests.support import (
    FLIGHT_LINES,
    BASE_TIMESTAMP,
    MessageLog,
    create_flights_df,
    rows,
    unreadable,
    write_lines,
    write_raw_file,
)

LATE_DEPARTURE = "6,2008-03-01,UA,21,ORD,LAX,1800,20.00,2100,40.00"


@pytest.fixture
def log(tmp_path):
    return MessageLog(tmp_path / "log")


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "progress"), until_caught_up=True)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def minutes_after(start, *minutes):
    return [start + dt.timedelta(minutes=offset) for offset in minutes]


def test_airport_leaderboard_is_emitted_after_each_batch(spark, log, run, out):
    for start in (0, 4, 8):
        log.send(FLIGHT_LINES[start : start + 4])
    emitted = []
    leaderboard = Leaderboard(Table(spark, out), emitted.append, banner=False)
    stream = decode_messages(
        read_log_stream(spark, log.path, StreamOptions(files_per_batch=1))
    )
    start_airport_leaderboard([stream], leaderboard, run, k=2).awaitTermination()
    assert emitted == ["CMI: 4", "ORD: 4", "ORD: 8", "CMI: 4", "ORD: 11", "CMI: 5"]


def test_carrier_leaderboard_prints_banner_and_six_decimals(
    spark, log, run, out, capsys
):
    log.send([*FLIGHT_LINES, None])
    leaderboard = Leaderboard(Table(spark, out))
    start_carrier_leaderboard(
        read_log_stream(spark, log.path), leaderboard, run
    ).awaitTermination()
    assert (
        capsys.readouterr().out == "======\nAA: -8.166667\nUA: 2.333333\nDL: 9.000000\n"
    )


@pytest.mark.parametrize("order", [1, -1])
def test_equal_fractional_means_tie_regardless_of_order_or_partitioning(
    spark, log, run, out, order
):
    delays = {
        "AA": ["0.10", "0.20", "0.30"],
        "BB": ["0.30", "0.20", "0.10"],
        "CC": ["0.20"],
    }
    lines = [
        f"4,2008-02-28,{c},1,CMI,ORD,0700,{d},0800,0" for c in delays for d in delays[c]
    ]
    lines = lines[::order]
    expected = [("CMI", ["AA", "BB", "CC"])]
    for flights in (
        create_flights_df(spark, lines).coalesce(1),
        create_flights_df(spark, lines).repartition(3),
    ):
        assert rows(rank_by_airport(flights, CARRIERS)) == expected
    log.send(lines[::2])
    log.send(lines[1::2])
    store = ParquetStore(spark, out)
    messages = read_log_stream(spark, log.path, StreamOptions(files_per_batch=1))
    start_airport_lists(messages, CARRIERS, store, run).awaitTermination()
    assert rows(store.read(CARRIERS.table)) == expected


def test_starting_from_latest_offset_counts_only_new_messages(
    spark, cli, log, run, out
):
    options = ("--start", "end", "--checkpoint", run.checkpoint, "--until-caught-up")
    for lines in (FLIGHT_LINES, FLIGHT_LINES[:1], FLIGHT_LINES[4:5]):
        log.send(lines)
        cli("live-airports", log.path, out, *options)
    assert rows(Table(spark, out).read()) == [
        (1, "ORD", 2),
        (2, "CMI", 1),
        (3, "LAX", 1),
    ]


def test_file_is_ingested_regardless_of_modification_time(spark, run, out, tmp_path):
    for name, mtime in (
        ("recent", BASE_TIMESTAMP.timestamp()),
        ("moved_in_later", 1000),
    ):
        write_lines(tmp_path / "inbox" / name, FLIGHT_LINES[:1])
        os.utime(tmp_path / "inbox" / name, (mtime, mtime))
        lines = read_flight_lines(
            spark, str(tmp_path / "inbox"), follow=StreamOptions()
        )
        start_departure_totals(lines, out, run).awaitTermination()
    assert rows(Table(spark, out).read()) == [("CMI", "AA", 2, 2, -4.0, -2.0)]


def test_raw_files_update_route_table_while_both_queries_run(spark, out, tmp_path):
    (tmp_path / "raw").mkdir()
    raw_fields = read_raw_fields(spark, str(tmp_path / "raw"), follow=StreamOptions())
    run = StreamRun(str(tmp_path / "progress"), interval_seconds=1)
    queries = start_raw_route_delays(raw_fields, str(tmp_path / "feed"), out, run)
    write_raw_file(tmp_path / "upload", FLIGHT_LINES[:4])
    (tmp_path / "upload").rename(tmp_path / "raw" / "february.csv")
    for query in queries:
        query.processAllAvailable()
        query.stop()
    assert rows(Table(spark, out).read()) == [("CMI", "ORD", 4, Decimal("-7.75"))]


def test_itinerary_is_retracted_when_better_leg_is_ingested(spark, log, run, out):
    store = ItineraryStore(spark, out)
    second_leg = FLIGHT_LINES[4]
    slow_leg = FLIGHT_LINES[2]
    fast_leg = FLIGHT_LINES[0]
    steps = (
        ([second_leg], []),
        ([slow_leg], [(12,)]),
        ([fast_leg, fast_leg], [(10,), (10,)]),
    )
    for lines, expected_first_legs in steps:
        log.send(lines)
        start_itineraries(
            read_log_stream(spark, log.path), store, run
        ).awaitTermination()
        assert (
            rows(store.itineraries.read().select("leg1_flight_num"))
            == expected_first_legs
        )


@pytest.mark.parametrize(
    ("command", "outputs", "table", "stored_rows"),
    [
        ("live-itineraries", ["out"], "out/itineraries", 6),
        ("live-latest", ["out"], "out", 12),
        ("live-dedup", ["out", "totals"], "out", 10),
    ],
)
def test_late_batch_does_not_read_or_rewrite_stored_rows(
    spark, cli, log, run, tmp_path, command, outputs, table, stored_rows
):
    output_dirs = [tmp_path / name for name in outputs]
    args = (
        command,
        log.path,
        *output_dirs,
        "--checkpoint",
        run.checkpoint,
        "--until-caught-up",
    )
    log.send(FLIGHT_LINES[1:])
    cli(*args)
    with unreadable(tmp_path / table):
        log.send(FLIGHT_LINES[:2])
        cli(*args)
    assert len(rows(Table(spark, str(tmp_path / table)).read())) == stored_rows


def test_late_event_merges_bursts_across_month_boundary(spark, log, run, out):
    midnight = dt.datetime(2008, 3, 1, tzinfo=dt.UTC)
    for minutes, expected_sizes in (([-60, 60], [(1,), (1,)]), ([0], [(3,)])):
        log.send([LATE_DEPARTURE] * len(minutes), minutes_after(midnight, *minutes))
        start_delay_bursts(
            read_log_stream(spark, log.path), out, run
        ).awaitTermination()
        assert rows(read_bursts(spark, out).select("flights")) == expected_sizes


def run_until_windows_close(spark, log, run, out):
    queries = start_finalized_hourly_delays(
        read_log_stream(spark, log.path), out, f"{out}_doubtful", run
    )
    for query in queries:
        query.awaitTermination()
    return queries[0]


def test_far_future_timestamp_is_quarantined_without_dropping_on_time_events(
    spark, log, run, out
):
    minutes_per_year = 365 * 24 * 60
    for minutes in ([minutes_per_year], [10, 20, 200]):
        log.send(
            [LATE_DEPARTURE] * len(minutes), minutes_after(BASE_TIMESTAMP, *minutes)
        )
        run_until_windows_close(spark, log, run, out)
    assert rows(spark.read.parquet(out)) == [(BASE_TIMESTAMP, "ORD", 2, 2, 20.0)]
    assert rows(spark.read.parquet(f"{out}_doubtful").select("msg_offset")) == [(0,)]


def test_closed_window_is_emitted_once_and_evicted_from_state(
    spark, log, run, out, caplog
):
    within_watermark, behind_watermark = 20, 30
    for minutes in ([10, 170], [within_watermark, 181], [behind_watermark, 600]):
        log.send(
            [LATE_DEPARTURE] * len(minutes), minutes_after(BASE_TIMESTAMP, *minutes)
        )
        query = run_until_windows_close(spark, log, run, out)
    assert rows(spark.read.parquet(out)) == [
        (hour, "ORD", flights, flights, 20.0)
        for hour, flights in zip(
            minutes_after(BASE_TIMESTAMP, 0, 120, 180), [2, 1, 1], strict=True
        )
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert "dropped 1 rows behind the watermark" in caplog.text


def test_online_model_scores_batch_before_training_on_it(
    spark, log, run, out, tmp_path
):
    for _ in range(2):
        log.send([LATE_DEPARTURE] * 50)
    messages = read_log_stream(spark, log.path, StreamOptions(files_per_batch=1))
    start_online_model(messages, str(tmp_path / "model"), out, run).awaitTermination()
    first, second = rows(Table(spark, out).read().select("batch", "mean_probability"))
    assert first == (0, 0.5)
    assert second[1] > 0.95


def test_concurrent_streams_have_independent_state_partition_counts(
    spark, log, run, out
):
    log.send(FLIGHT_LINES)
    shared_session = stream_session(spark, 2000)
    queries = {}
    for partitions in (2, 3):
        query_session = stream_session(shared_session, partitions)
        store = ParquetStore(query_session, f"{out}/{partitions}")
        queries[partitions] = start_route_delays(
            read_log_stream(query_session, log.path), store, run.stage(partitions)
        )
    for partitions, query in queries.items():
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numStateStoreInstances == partitions
    for session in (shared_session, stream_session(shared_session)):
        assert session.conf.get("spark.sql.shuffle.partitions") == "2000"


def test_queries_use_default_trigger_intervals_and_stop_on_sigterm(
    spark, log, out, tmp_path
):
    log.send(FLIGHT_LINES)
    messages = read_log_stream(spark, log.path)
    leaderboard = Leaderboard(Table(spark, out))
    store = ParquetStore(spark, str(tmp_path))
    queries = [
        start_carrier_leaderboard(messages, leaderboard, StreamRun(f"{tmp_path}/a")),
        start_route_delays(messages, store, StreamRun(f"{tmp_path}/b")),
    ]
    assert [q._jsq.streamingQuery().trigger().intervalMs() for q in queries] == [
        10_000,
        30_000,
    ]
    threading.Timer(3, os.kill, [os.getpid(), signal.SIGTERM]).start()
    run_until_stopped(queries)
    assert not any(query.isActive for query in queries)


def test_one_failing_query_stops_the_others(spark, log, tmp_path):
    def fail_batch(batch_df, batch):
        raise OSError("disk full")

    log.send(FLIGHT_LINES)
    messages = read_log_stream(spark, log.path)
    run = StreamRun(str(tmp_path))
    healthy = run.stage("healthy").append_files(messages, f"{tmp_path}/copy")
    with pytest.raises(StreamingQueryException, match="disk full"):
        run_until_stopped(
            [healthy, run.stage("failing").for_each_batch(messages, fail_batch)]
        )
    assert not healthy.isActive
