"""Subcommands for batch jobs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from aerotally.cli import arguments as arg
from aerotally.models.late_arrival import train_and_score
from aerotally.models.training import FIRST_SCORED_YEAR
from aerotally.operators.filters import MissingPolicy
from aerotally.plans.ingest.archiving import archive_files
from aerotally.plans.ingest.cleaning import clean_files
from aerotally.plans.ingest.exporting import export_flights
from aerotally.plans.ingest.loading import load_files
from aerotally.plans.ingest.sampling import write_carrier_sample
from aerotally.plans.itineraries.legs import store_daily_legs
from aerotally.plans.itineraries.requests import answer_requests
from aerotally.plans.itineraries.two_leg import build_from_raw_files, store_itineraries
from aerotally.plans.itineraries.upkeep import ItineraryStore
from aerotally.plans.quality.validation import validate_and_quarantine
from aerotally.plans.rankings.by_airport import rank_files
from aerotally.plans.rankings.dumps import upsert_dumps, write_insert_script
from aerotally.plans.rankings.publishing import publish_raw_files
from aerotally.plans.routes.monthly_totals import MonthlyRouteTotals
from aerotally.plans.routes.timetable import store_timetable
from aerotally.sinks.serving import open_store
from aerotally.sinks.table import Table
from aerotally.sources.files import snapshot_flight_files, read_lines_with_position

command = arg.CommandRegistry()

_TABLES = arg.argument("folder", "folder that holds the job's tables")
_TABLE_NAME = arg.argument("--table", "name of the flight table", default="flights")
_POLICIES = [policy.value for policy in MissingPolicy]
_DAYS_IN_A_YEAR = 366


@command(
    arg.argument("source", "folder of text files"),
    arg.argument(
        "output", "line table to write, named *.parquet; it must not exist yet"
    ),
)
def pack(spark: SparkSession, args: Namespace) -> None:
    """Archive text files as a Parquet line table."""
    archive_files(spark, args.source, args.output)


@command(arg.RAW_SOURCE, arg.OUTPUT_FOLDER, arg.SUFFIX)
def clean(spark: SparkSession, args: Namespace) -> None:
    """Convert wide CSV files to ten-field flight lines."""
    clean_files(spark, args.source, args.output, args.suffix)


@command(
    arg.LINE_SOURCE,
    _TABLES,
    _TABLE_NAME,
    arg.PATTERN,
    arg.argument("--strict", "fail on a malformed line", action="store_true"),
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Load new flight files into the named flight table."""
    load_files(spark, args.source, args.table, args.folder, args.pattern, args.strict)


@command(arg.FLIGHTS, arg.OUTPUT_FOLDER)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export stored flights as flight lines."""
    export_flights(arg.read_flight_table(spark, args), args.output)


@command(
    arg.RANKING,
    arg.LINE_SOURCE,
    arg.OUTPUT_FOLDER,
    arg.PATTERN,
    arg.LENGTH,
    arg.argument(
        "--missing", "missing-value policy", choices=_POLICIES, default="measure"
    ),
)
def rank(spark: SparkSession, args: Namespace) -> None:
    """Write each airport's top carriers or destinations as rank text."""
    ranking = arg.RANKINGS[args.ranking]
    rank_files(
        spark,
        args.source,
        args.output,
        ranking,
        args.pattern,
        args.length,
        args.missing,
    )


@command(
    arg.RANKING,
    arg.argument("source", "file or folder of rank text"),
    arg.OUTPUT_FOLDER,
    arg.argument("--table", "table to insert into, if not the ranking's serving table"),
)
def rank_inserts(spark: SparkSession, args: Namespace) -> None:
    """Convert rank text to a script of INSERT statements, preserving input order."""
    lines = read_lines_with_position(spark, args.source)
    write_insert_script(
        lines, ["place"], arg.RANKINGS[args.ranking], args.output, args.table
    )


@command(
    arg.RANKING,
    arg.argument("dumps", "Parquet table of run_id, line_no and line"),
    arg.STORE,
)
def apply_rank_dumps(spark: SparkSession, args: Namespace) -> None:
    """Upsert each airport's latest ranking from the dumps into the serving table."""
    store = open_store(spark, args.store)
    upsert_dumps(spark.read.parquet(args.dumps), arg.RANKINGS[args.ranking], store)


@command(
    arg.RAW_SOURCE,
    arg.argument(
        "cleaned", "folder in which each run's cleaned flights get a subfolder"
    ),
    arg.STORE,
    arg.SUFFIX,
    arg.LENGTH,
)
def publish_ranks(spark: SparkSession, args: Namespace) -> None:
    """Clean wide CSV files, rank per airport and update both ranking tables."""
    store = open_store(spark, args.store)
    publish_raw_files(spark, args.source, args.cleaned, store, args.suffix, args.length)


@command(arg.FLIGHTS, arg.TABLE_FOLDER, *arg.TRIP_RULES)
def itineraries(spark: SparkSession, args: Namespace) -> None:
    """Store the best two-leg itineraries for a year."""
    store_itineraries(
        arg.read_flight_table(spark, args), args.output, arg.build_trip_rules(args)
    )


@command(arg.RAW_SOURCE, _TABLES, _TABLE_NAME, arg.SUFFIX, *arg.TRIP_RULES)
def raw_itineraries(spark: SparkSession, args: Namespace) -> None:
    """Clean wide CSV files, load the flight table and store its itineraries."""
    rules = arg.build_trip_rules(args)
    build_from_raw_files(
        spark, args.source, args.table, args.folder, rules, args.suffix
    )


@command(
    arg.FLIGHTS, arg.LINE_SOURCE, _TABLES, arg.PATTERN, arg.PERIOD, *arg.TRIP_RULES
)
def refresh_itineraries(spark: SparkSession, args: Namespace) -> None:
    """Update stored itineraries from late-arriving flight files and show the changed dates."""
    store = ItineraryStore(spark, args.folder, arg.build_trip_rules(args), args.period)
    store.add_history(arg.read_flight_table(spark, args))
    changes = store.add_delivery(
        snapshot_flight_files(spark, args.source, args.pattern)
    )
    changes.filter("added + removed > 0").orderBy("dep_date").show(_DAYS_IN_A_YEAR)


@command(
    arg.argument(
        "requests", "Parquet table of request_id, start_date, origin, via and dest"
    ),
    arg.FLIGHTS,
    arg.TABLE_FOLDER,
    *arg.TRIP_RULES,
)
def answer_trips(spark: SparkSession, args: Namespace) -> None:
    """Store the best flights for each requested two-leg trip."""
    requests = spark.read.parquet(args.requests)
    flights = arg.read_flight_table(spark, args)
    Table(spark, args.output).overwrite(
        answer_requests(requests, flights, arg.build_trip_rules(args))
    )


@command(arg.FLIGHTS, arg.TABLE_FOLDER)
def timetable(spark: SparkSession, args: Namespace) -> None:
    """Store the operating seasons and weekdays of each flight service."""
    store_timetable(arg.read_flight_table(spark, args), args.output)


@command(arg.FLIGHTS, arg.TABLE_FOLDER, arg.CUTOFF)
def daily_legs(spark: SparkSession, args: Namespace) -> None:
    """Store the best morning and afternoon flights per route and day."""
    store_daily_legs(arg.read_flight_table(spark, args), args.output, args.cutoff)


@command(
    arg.FLIGHTS,
    arg.LINE_SOURCE,
    arg.TABLE_FOLDER,
    arg.PATTERN,
    arg.argument(
        "--max-files", "leave further new files for the next run", type=arg.positive
    ),
)
def merge_totals(spark: SparkSession, args: Namespace) -> None:
    """Merge new flight files into the monthly route totals."""
    totals = MonthlyRouteTotals(spark, args.output)
    totals.add_history(arg.read_flight_table(spark, args))
    totals.add_delivery(
        snapshot_flight_files(spark, args.source, args.pattern), args.max_files
    )


@command(
    arg.FLIGHTS,
    arg.TABLE_FOLDER,
    arg.argument("quarantine", "folder of the failing rows"),
)
def validate(spark: SparkSession, args: Namespace) -> None:
    """Validate flights, quarantine invalid rows and show the counts."""
    valid_table = Table(spark, args.output)
    quarantine_table = Table(spark, args.quarantine)
    validate_and_quarantine(
        arg.read_flight_table(spark, args), valid_table, quarantine_table
    ).show()


@command(
    arg.FLIGHTS,
    arg.TABLE_FOLDER,
    arg.argument("--size", "flights per carrier", type=arg.positive, default=1000),
    arg.argument("--seed", "the same seed draws the same flights", type=int, default=0),
)
def sample(spark: SparkSession, args: Namespace) -> None:
    """Store an equal-sized random sample of each carrier's flights."""
    write_carrier_sample(
        arg.read_flight_table(spark, args), args.output, args.size, args.seed
    )


@command(
    arg.FLIGHTS,
    arg.argument("model", "folder to save the model in; it must not exist yet"),
    arg.TABLE_FOLDER,
    arg.argument(
        "--score-from", "first year to score", type=int, default=FIRST_SCORED_YEAR
    ),
)
def predict_late(spark: SparkSession, args: Namespace) -> None:
    """Train the late-arrival model on earlier years and score the later ones."""
    scored = train_and_score(
        arg.read_flight_table(spark, args), args.model, args.score_from
    )
    Table(spark, args.output).overwrite(scored)
