"""Subcommands for long-running streaming jobs."""

import signal
import threading
from argparse import Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import wraps

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerotally.cli import arguments as arg
from aerotally.operators.records import decode_messages
from aerotally.plans.itineraries.upkeep import ItineraryStore
from aerotally.sinks.leaderboard import Leaderboard
from aerotally.sinks.serving import open_store
from aerotally.sinks.table import Table
from aerotally.sources.files import StreamOptions, read_flight_lines, read_raw_fields
from aerotally.sources.messages import read_message_stream
from aerotally.streaming import (
    airport_activity,
    all_reports,
    archive,
    arriving_files,
    bursts,
    itineraries,
    leaderboard_history,
    leaderboards,
    scoring,
    serving,
)
from aerotally.streaming.runner import StreamRun, stream_session

command = arg.CommandRegistry()

QueryStarter = Callable[
    [SparkSession, Namespace, StreamRun], StreamingQuery | list[StreamingQuery]
]

_MESSAGE_SOURCE = (
    "kafka://HOST:PORT,HOST:PORT/TOPIC, or the path of a Parquet message log"
)
_START_POSITIONS = ("beginning", "end")
_MESSAGES = arg.combine_arguments(
    arg.argument("messages", _MESSAGE_SOURCE),
    arg.argument(
        "--start",
        "where a new job joins the topic",
        choices=_START_POSITIONS,
        default=_START_POSITIONS[0],
    ),
)
_MODEL = arg.argument("model", "folder of the model")
_APPEND_OUTPUT = arg.argument("output", "folder to append Parquet files to")
_RUN_OPTIONS = (
    arg.argument("--checkpoint", "shared folder for the job's progress", required=True),
    arg.argument(
        "--interval", "seconds between batches (10; 30 for routes)", type=arg.positive
    ),
    arg.argument(
        "--until-caught-up", "end when the input is used up", action="store_true"
    ),
    arg.argument("--state-partitions", "state stores of a new job", type=arg.positive),
)


def run_until_stopped(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate, one fails, or the process receives SIGINT or SIGTERM."""
    stop_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set()) for sig in signals
    }
    try:
        while not stop_event.wait(0.2):
            active_queries = [query for query in queries if query.isActive]
            for query in queries:
                if error := query.exception():
                    raise error
            if not active_queries:
                return
    finally:
        for query in queries:
            # A signal to the whole process group may have shut Spark down already.
            with suppress(Py4JError):
                query.stop()
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


def stream_command(*arguments: arg.Argument) -> Callable[[QueryStarter], arg.Job]:
    """Register a function that starts one or more streaming queries as a subcommand."""

    def register(start_queries: QueryStarter) -> arg.Job:
        @wraps(start_queries)
        def job(spark: SparkSession, args: Namespace) -> None:
            run = StreamRun(args.checkpoint, args.interval, args.until_caught_up)
            queries = start_queries(
                stream_session(spark, args.state_partitions), args, run
            )
            run_until_stopped(queries if isinstance(queries, list) else [queries])

        return command(*arguments, *_RUN_OPTIONS)(job)

    return register


def _read_message_stream(
    spark: SparkSession, args: Namespace, feed: int = 0
) -> DataFrame:
    """Read the primary message source (``feed`` 0) or an ``--also`` source (1 and up)."""
    source = args.also[feed - 1] if feed else args.messages
    end_offsets = (
        Table(spark, f"{args.checkpoint}/ends/{feed}") if args.start == "end" else None
    )
    return read_message_stream(spark, source, end_offsets)


@stream_command(
    _MESSAGES,
    arg.TABLE_FOLDER,
    arg.argument(
        "--also", f"a further feed: {_MESSAGE_SOURCE}", action="append", default=[]
    ),
    arg.argument(
        "--files", "a further feed: a folder of files", action="append", default=[]
    ),
    arg.argument(
        "--no-banner", "print no line between the leaderboards", action="store_true"
    ),
    arg.LENGTH,
)
def live_airports(
    spark: SparkSession, args: Namespace, run: StreamRun
) -> StreamingQuery:
    """Print and store the busiest airports after each micro-batch."""
    feeds = [
        decode_messages(_read_message_stream(spark, args, feed))
        for feed in range(1 + len(args.also))
    ]
    feeds += [
        read_flight_lines(spark, folder, follow=StreamOptions())
        for folder in args.files
    ]
    leaderboard = Leaderboard(Table(spark, args.output), banner=not args.no_banner)
    return leaderboards.start_airport_leaderboard(feeds, leaderboard, run, args.length)


@stream_command(_MESSAGES, arg.TABLE_FOLDER, arg.LENGTH)
def live_carriers(
    spark: SparkSession, args: Namespace, run: StreamRun
) -> StreamingQuery:
    """Print and store the most punctual carriers after each micro-batch."""
    messages = _read_message_stream(spark, args)
    leaderboard = Leaderboard(Table(spark, args.output))
    return leaderboards.start_carrier_leaderboard(
        messages, leaderboard, run, args.length
    )


@stream_command(arg.RANKING, _MESSAGES, arg.STORE, arg.LENGTH)
def live_lists(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Maintain each airport's top carriers or destinations in the serving table."""
    messages = _read_message_stream(spark, args)
    store = open_store(spark, args.store)
    ranking = arg.RANKINGS[args.ranking]
    return serving.start_airport_lists(messages, ranking, store, run, args.length)


@stream_command(_MESSAGES, arg.STORE)
def live_routes(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Maintain each route's mean arrival delay in the serving table."""
    messages = _read_message_stream(spark, args)
    store = open_store(spark, args.store)
    return serving.start_route_delays(messages, store, run)


@stream_command(
    _MESSAGES,
    arg.STORE,
    arg.argument("folder", "folder of the leaderboards"),
    arg.LENGTH,
)
def live_reports(
    spark: SparkSession, args: Namespace, run: StreamRun
) -> StreamingQuery:
    """Maintain both leaderboards and all three serving tables in a single job."""
    outputs = all_reports.ReportOutputs(
        overview=Table(spark, f"{args.folder}/overview"),
        airports=Leaderboard(Table(spark, f"{args.folder}/airports")),
        carriers=Leaderboard(Table(spark, f"{args.folder}/carriers")),
        store=open_store(spark, args.store),
    )
    messages = _read_message_stream(spark, args)
    return all_reports.start_all_reports(messages, outputs, run, args.length)


@stream_command(arg.LINE_SOURCE, arg.TABLE_FOLDER, arg.PATTERN)
def live_file_totals(
    spark: SparkSession, args: Namespace, run: StreamRun
) -> StreamingQuery:
    """Maintain departure delay totals from incoming flight files."""
    lines = read_flight_lines(spark, args.source, args.pattern, StreamOptions())
    return arriving_files.start_departure_totals(lines, args.output, run)


@stream_command(
    arg.RAW_SOURCE,
    arg.argument("feed", "folder for cleaned lines"),
    arg.TABLE_FOLDER,
    arg.SUFFIX,
)
def live_raw_routes(
    spark: SparkSession, args: Namespace, run: StreamRun
) -> list[StreamingQuery]:
    """Clean incoming wide CSV files and maintain each route's mean arrival delay."""
    raw_fields = read_raw_fields(spark, args.source, args.suffix, StreamOptions())
    return arriving_files.start_raw_route_delays(
        raw_fields, args.feed, args.output, run
    )


@stream_command(
    arg.LINE_SOURCE,
    arg.argument("brokers", "HOST:PORT,HOST:PORT"),
    arg.argument("--topic", "topic to send to", default="flights"),
    arg.PATTERN,
)
def feed_topic(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Publish lines from incoming flight files to the Kafka topic."""
    lines = read_flight_lines(spark, args.source, args.pattern, StreamOptions())
    return run.send_to_topic(lines, args.brokers, args.topic)


@stream_command(
    _MESSAGES, _APPEND_OUTPUT, arg.argument("quarantine", "folder of broken messages")
)
def live_archive(
    spark: SparkSession, args: Namespace, run: StreamRun
) -> list[StreamingQuery]:
    """Decode messages into a typed archive and quarantine malformed ones."""
    messages = _read_message_stream(spark, args)
    return archive.start_archive(messages, args.output, args.quarantine, run)


@stream_command(_MESSAGES, arg.TABLE_FOLDER, arg.PERIOD)
def live_latest(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Maintain the latest record for each flight."""
    messages = _read_message_stream(spark, args)
    return archive.start_latest_flights(messages, args.output, run, args.period)


@stream_command(
    _MESSAGES, arg.TABLE_FOLDER, arg.argument("totals", "folder of carrier totals")
)
def live_dedup(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Store deduplicated flight reports and aggregate them by carrier."""
    messages = _read_message_stream(stream_session(spark, state_on_disk=True), args)
    return archive.start_deduplication(messages, args.output, args.totals, run)


@stream_command(_MESSAGES, arg.TABLE_FOLDER)
def live_hourly(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Count hourly departures and arrivals per airport."""
    messages = _read_message_stream(spark, args)
    return airport_activity.start_hourly_traffic(messages, args.output, run)


@stream_command(
    _MESSAGES, arg.TABLE_FOLDER, arg.argument("overdue", "folder of overdue messages")
)
def live_daily(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Maintain each airport's departure delay by flight date."""
    messages = _read_message_stream(spark, args)
    return airport_activity.start_daily_delays(messages, args.output, args.overdue, run)


@stream_command(
    _MESSAGES,
    _APPEND_OUTPUT,
    arg.argument("doubtful", "folder of the messages whose time stamp is not believed"),
    arg.argument(
        "--grace-minutes", "how long an hour stays open", type=int, default=120
    ),
    arg.argument(
        "--trusted-days",
        "how long after its flight a stamp may be",
        type=int,
        default=3,
    ),
)
def live_closed_hours(
    spark: SparkSession, args: Namespace, run: StreamRun
) -> list[StreamingQuery]:
    """Append each airport's hourly departure delay once the window is finalized."""
    return airport_activity.start_finalized_hourly_delays(
        _read_message_stream(spark, args),
        args.output,
        args.doubtful,
        run,
        args.grace_minutes,
        args.trusted_days,
    )


@stream_command(_MESSAGES, arg.TABLE_FOLDER)
def live_percentiles(
    spark: SparkSession, args: Namespace, run: StreamRun
) -> StreamingQuery:
    """Maintain each airport's approximate median and 90th percentile departure delay."""
    messages = _read_message_stream(spark, args)
    return airport_activity.start_delay_percentiles(messages, args.output, run)


@stream_command(_MESSAGES, arg.TABLE_FOLDER)
def live_bursts(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Group each airport's late departures into bursts."""
    messages = _read_message_stream(spark, args)
    return bursts.start_delay_bursts(messages, args.output, run)


@stream_command(_MESSAGES, arg.TABLE_FOLDER, arg.LENGTH)
def live_snapshots(
    spark: SparkSession, args: Namespace, run: StreamRun
) -> StreamingQuery:
    """Maintain month-end snapshots of the carrier leaderboard."""
    messages = _read_message_stream(spark, args)
    return leaderboard_history.start_monthly_snapshots(
        messages, args.output, run, args.length
    )


@stream_command(_MESSAGES, arg.TABLE_FOLDER, arg.LENGTH)
def live_weekly(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Maintain the carrier leaderboard for each seven-day sliding window."""
    messages = _read_message_stream(spark, args)
    return leaderboard_history.start_sliding_leaderboard(
        messages, args.output, run, k=args.length
    )


@stream_command(arg.FLIGHTS, _MESSAGES, arg.TABLE_FOLDER)
def live_backfilled(
    spark: SparkSession, args: Namespace, run: StreamRun
) -> StreamingQuery:
    """Rank all carriers over the stored flights plus the stream."""
    history = arg.read_flight_table(spark, args)
    messages = _read_message_stream(spark, args)
    return leaderboards.start_backfilled_ranking(history, messages, args.output, run)


@stream_command(
    _MESSAGES,
    arg.argument("folder", "folder of the itineraries"),
    arg.PERIOD,
    *arg.TRIP_RULES,
)
def live_itineraries(
    spark: SparkSession, args: Namespace, run: StreamRun
) -> StreamingQuery:
    """Continuously update the best two-leg itineraries."""
    store = ItineraryStore(spark, args.folder, arg.build_trip_rules(args), args.period)
    return itineraries.start_itineraries(_read_message_stream(spark, args), store, run)


@stream_command(arg.FLIGHTS, _MESSAGES, _APPEND_OUTPUT)
def live_alerts(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Append an alert for each arrival that is unusually late for its route."""
    history = arg.read_flight_table(spark, args)
    messages = _read_message_stream(spark, args)
    return scoring.start_delay_alerts(history, messages, args.output, run)


@stream_command(arg.FLIGHTS, _MESSAGES, _MODEL, _APPEND_OUTPUT)
def live_predictions(
    spark: SparkSession, args: Namespace, run: StreamRun
) -> StreamingQuery:
    """Append a predicted arrival delay for each departure."""
    history = arg.read_flight_table(spark, args)
    messages = _read_message_stream(spark, args)
    return scoring.start_arrival_predictions(
        history, messages, args.model, args.output, run
    )


@stream_command(_MESSAGES, _MODEL, arg.TABLE_FOLDER)
def live_model(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Continuously retrain the late-arrival model and track its quality."""
    messages = _read_message_stream(spark, args)
    return scoring.start_online_model(messages, args.model, args.output, run)
