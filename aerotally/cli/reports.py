"""Subcommands for reporting and table maintenance."""

import datetime
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from aerotally.cli import arguments as arg
from aerotally.plans.itineraries.legs import daily_legs_table, look_up_trip
from aerotally.reports import REPORTS
from aerotally.sinks.table import Table

command = arg.CommandRegistry()

_TABLE = arg.argument("table", "folder of a table that a job keeps")
_OUTPUT = (
    arg.argument(
        "--output",
        "new folder to write all rows to as Parquet, instead of showing some",
    ),
    arg.argument("--rows", "rows to show", type=arg.positive, default=20),
)


@command(
    arg.argument("name", "one of: %(choices)s", choices=REPORTS, metavar="name"),
    arg.argument("dataset", "folder with the dataset's Parquet tables"),
    *_OUTPUT,
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on a dataset folder."""
    _write_or_show(REPORTS[args.name](spark, args.dataset), args)


@command(
    arg.argument("legs", "folder of the table that daily-legs has written"),
    arg.argument("date", "start date, as yyyy-mm-dd", type=datetime.date.fromisoformat),
    arg.argument(
        "airports", "origin, stopover and destination", nargs=3, metavar="AIRPORT"
    ),
    arg.GAP_DAYS,
    *_OUTPUT,
)
def trip(spark: SparkSession, args: Namespace) -> None:
    """Look up the best flights for one two-leg trip."""
    legs = daily_legs_table(spark, args.legs)
    _write_or_show(
        look_up_trip(legs, args.date, *args.airports, args.gap_days).orderBy(
            "dep_date"
        ),
        args,
    )


@command(_TABLE, *_OUTPUT)
def show(spark: SparkSession, args: Namespace) -> None:
    """Show or export the current rows of a table."""
    _write_or_show(Table(spark, args.table).read(), args)


@command(_TABLE)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table by rewriting it with all recorded changes applied. Stop its job first."""
    table = Table.as_written(spark, args.table)
    table.overwrite(table.read())


@command(_TABLE)
def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a table no longer uses. Stop its job before deleting them."""
    for folder in Table(spark, args.table).unused_folders():
        print(folder)


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=80)
