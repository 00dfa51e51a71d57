"""Subcommand registration and shared CLI arguments."""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aerotally.plans.itineraries.legs import DEFAULT_RULES, TripRules
from aerotally.schema import AIRPORT_RANKINGS, LIST_LENGTH
from aerotally.sinks.table import PERIODS

Argument = Callable[[argparse.ArgumentParser], object]
Job = Callable[[SparkSession, argparse.Namespace], None]

RANKINGS = {ranking.name: ranking for ranking in AIRPORT_RANKINGS}


class CommandRegistry:
    """Decorator that registers functions as subcommands, using their names and docstrings."""

    def __init__(self) -> None:
        self._jobs: list[tuple[Job, tuple[Argument, ...]]] = []

    def __call__(self, *arguments: Argument) -> Callable[[Job], Job]:
        def register(job: Job) -> Job:
            self._jobs.append((job, arguments))
            return job

        return register

    def add_to(self, subparsers: argparse.Action) -> None:
        for job, arguments in self._jobs:
            name = job.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            parser.set_defaults(job=job)
            for add_argument in arguments:
                add_argument(parser)


def argument(name: str, help_text: str, **options: object) -> Argument:
    if options.get("default"):
        help_text += " (default: %(default)s)"
    return lambda parser: parser.add_argument(name, help=help_text, **options)


def combine_arguments(*arguments: Argument) -> Argument:
    return lambda parser: [add_argument(parser) for add_argument in arguments]


def positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is not at least 1")
    return int(text)


RAW_SOURCE = argument(
    "source", "folder of wide CSV files, or their line table (*.parquet)"
)
LINE_SOURCE = argument(
    "source", "folder of flight files, or their line table (*.parquet)"
)
FLIGHTS = argument(
    "flights", "name of the flight table, or a Parquet path with a '/' in it"
)
OUTPUT_FOLDER = argument("output", "folder to write; it must not exist yet")
TABLE_FOLDER = argument("output", "folder of the table to write or update")
STORE = argument(
    "store", "serving tables: FOLDER, sqlite:FILE or cassandra://HOST,HOST/KEYSPACE"
)
SUFFIX = argument("--suffix", "take only the files named *SUFFIX.csv", default="")
PATTERN = argument("--pattern", "take only the files whose name matches", default="*")
LENGTH = argument("--length", "entries per list", type=positive, default=LIST_LENGTH)
RANKING = argument("ranking", "what to rank at each airport", choices=RANKINGS)
PERIOD = argument(
    "--period", "dates that are stored together", choices=PERIODS, default="month"
)
CUTOFF = argument(
    "--cutoff", "HHMM that ends the morning", type=int, default=DEFAULT_RULES.cutoff
)
YEAR = argument("--year", "year of travel", type=int, default=DEFAULT_RULES.year)
GAP_DAYS = argument(
    "--gap-days", "days between the legs", type=int, default=DEFAULT_RULES.gap_days
)
TRIP_RULES = (YEAR, CUTOFF, GAP_DAYS)


def build_trip_rules(args: argparse.Namespace) -> TripRules:
    return TripRules(args.year, args.cutoff, args.gap_days)


def read_flight_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        spark.read.parquet(args.flights)
        if "/" in args.flights
        else spark.table(args.flights)
    )
