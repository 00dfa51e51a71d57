"""End-to-end tests for the batch CLI commands, using real files on disk."""

import datetime as dt

import pytest

from aerotally.cli import main
from aerotally.filesystem import FileSystem
from aerotally.plans.itineraries.legs import TripRules
from aerotally.plans.itineraries.two_leg import find_itineraries
from aerotally.plans.routes.monthly_totals import MonthlyRouteTotals
from aerotally.schema import CARRIERS, DESTINATIONS, FLIGHT_COLUMNS
from aerotally.sinks.serving import ParquetStore
from aerotally.sinks.table import Table
from aerotally.sources.dataset import read_flights, table_path
from aerotally.workspace import unique_name
from tests.support import (
    FLIGHT_LINES,
    assert_same_rows,
    create_flights_df,
    create_df,
    make_raw_line,
    read_lines,
    rows,
    unreadable,
    write_lines,
    write_raw_file,
    write_table,
)

START_DATE = dt.date(2008, 2, 28)
ITINERARIES = [
    (START_DATE, "CMI", "ORD", "CMI", "AA", 10, "UA", 24),
    (START_DATE, "CMI", "ORD", "CMI", "UA", 11, "UA", 24),
    (START_DATE, "CMI", "ORD", "LAX", "AA", 10, "AA", 20),
    (START_DATE, "CMI", "ORD", "LAX", "UA", 11, "AA", 20),
]


@pytest.fixture
def raw(tmp_path):
    write_raw_file(tmp_path / "raw" / "ontime_2008_2.csv", FLIGHT_LINES[:4], width=44)
    write_raw_file(tmp_path / "raw" / "ontime_2008_[3].csv", FLIGHT_LINES[4:], width=46)
    write_raw_file(tmp_path / "raw" / "header_only.csv", [])
    write_raw_file(tmp_path / "raw" / "notes.txt", FLIGHT_LINES)
    return tmp_path / "raw"


@pytest.fixture
def files(tmp_path):
    write_lines(tmp_path / "files" / "flights_1", FLIGHT_LINES[:4])
    write_lines(tmp_path / "files" / "flights_2", FLIGHT_LINES[4:])
    return tmp_path / "files"


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("history") / "flights"
    create_flights_df(spark, FLIGHT_LINES).write.parquet(str(path))
    return path


def test_clean_skips_headers_and_non_matching_files(cli, raw, tmp_path):
    cli("clean", raw, tmp_path / "all")
    cli("clean", raw, tmp_path / "march", "--suffix", "_[3]")
    assert sorted(read_lines(tmp_path / "all")) == sorted(FLIGHT_LINES)
    assert read_lines(tmp_path / "march") == FLIGHT_LINES[4:]


def test_clean_treats_blank_first_line_as_header_for_directory_and_table_input(
    cli, tmp_path
):
    raw_lines = [make_raw_line(line.split(",")) for line in FLIGHT_LINES[:2]]
    write_lines(tmp_path / "raw" / "no_header.csv", ["", *raw_lines])
    cli("pack", tmp_path / "raw", tmp_path / "raw.parquet")
    cli("clean", tmp_path / "raw.parquet", tmp_path / "from_table")
    cli("clean", tmp_path / "raw", tmp_path / "from_folder")
    assert read_lines(tmp_path / "from_table") == FLIGHT_LINES[:2]
    assert read_lines(tmp_path / "from_folder") == FLIGHT_LINES[:2]


def test_pack_numbers_lines_across_file_splits(spark, cli, files, tmp_path):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 120)
    try:
        cli("pack", files, tmp_path / "lines.parquet")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows(spark.read.parquet(str(tmp_path / "lines.parquet"))) == [
        *(
            ("flights_1", line_no, line)
            for line_no, line in enumerate(FLIGHT_LINES[:4], 1)
        ),
        *(
            ("flights_2", line_no, line)
            for line_no, line in enumerate(FLIGHT_LINES[4:], 1)
        ),
    ]


def test_clean_does_not_overwrite_existing_output(cli, raw, files):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli("clean", raw, files)
    assert len(list(files.iterdir())) == 2


def test_load_ingests_each_file_once_even_after_catalog_reset(
    spark, cli, files, tmp_path
):
    table = unique_name("flights")
    # Synthetic malformed lines: one truncated, one with an unparseable delay.
    malformed = [
        "2,2008-01-01,AA,1,ORD",
        "2,2008-01-01,AA,1,ORD,LAX,0700,oops,0800,3.00",
    ]
    cli("load", files, tmp_path / "it's here", "--table", table)
    write_lines(files / "flights 3+ä", [*malformed, "  "])
    cli("load", files, tmp_path / "it's here", "--table", table)
    spark.sql(f"DROP TABLE {table}")
    spark.sql(f"DROP TABLE {table}_malformed")
    cli("load", files, tmp_path / "it's here", "--table", table)

    loaded_df = spark.table(table)
    assert_same_rows(
        loaded_df.select(*FLIGHT_COLUMNS),
        create_flights_df(spark, FLIGHT_LINES + malformed),
    )
    assert rows(spark.sql(f"SHOW PARTITIONS {table}")) == [
        ("delivery=0/dep_year=2008",),
        ("delivery=0/dep_year=2009",),
        ("delivery=1/dep_year=2008",),
    ]
    assert rows(spark.table(f"{table}_malformed")) == [
        ("flights 3+ä", line, 1) for line in malformed
    ]


def test_load_ingests_same_named_files_without_scanning_existing_data(
    spark, cli, tmp_path
):
    table = unique_name("flights")
    write_lines(tmp_path / "a" / "part-0", FLIGHT_LINES[:4])
    write_lines(tmp_path / "b" / "part-0", FLIGHT_LINES[4:])
    cli("load", tmp_path / "a", tmp_path / "tables", "--table", table)
    with unreadable(tmp_path / "tables" / "flights"):
        for folder in "bab":
            cli("load", tmp_path / folder, tmp_path / "tables", "--table", table)
    assert_same_rows(
        spark.table(table).select(*FLIGHT_COLUMNS),
        create_flights_df(spark, FLIGHT_LINES),
    )


@pytest.mark.parametrize("broken_step", ["flights/delivery", "malformed/delivery"])
def test_interrupted_load_recovers_on_rerun(
    spark, cli, files, tmp_path, monkeypatch, broken_step
):
    table = unique_name("flights")
    original_publish = FileSystem.publish
    write_lines(files / "flights_3", [FLIGHT_LINES[0][:20]])

    def failing_publish(self, staging_path, path):
        if broken_step in path:
            raise OSError("power cut")
        original_publish(self, staging_path, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileSystem, "publish", failing_publish)
        cli("load", files, tmp_path / "tables", "--table", table)
    cli("load", files, tmp_path / "tables", "--table", table)
    assert spark.table(table).count() == len(FLIGHT_LINES) + 1
    assert (
        spark.read.parquet(str(tmp_path / "tables" / "flights")).count()
        == len(FLIGHT_LINES) + 1
    )
    assert spark.table(f"{table}_malformed").count() == 1


def test_strict_load_ingests_nothing_if_any_line_is_malformed(
    spark, cli, files, tmp_path
):
    table = unique_name("flights")
    write_lines(files / "flights_3", [FLIGHT_LINES[0][:20]])
    with pytest.raises(Exception, match="malformed line in flights_3"):
        cli("load", files, tmp_path / "tables", "--table", table, "--strict")
    assert spark.table(table).isEmpty()
    cli(
        "load",
        files,
        tmp_path / "tables",
        "--table",
        table,
        "--strict",
        "--pattern",
        "*[12]",
    )
    assert spark.table(table).count() == len(FLIGHT_LINES)


@pytest.mark.parametrize(
    ("options", "at_ord"),
    [
        (["carrier"], "(ORD,{(AA),(UA),(DL)})"),
        (["carrier", "--missing", "complete"], "(ORD,{(AA),(UA)})"),
        (["carrier", "--missing", "keep"], "(ORD,{(WN),(AA),(UA),(DL)})"),
        (["carrier", "--length", "1"], "(ORD,{(AA)})"),
        (["destination"], "(ORD,{(CMI),(LAX)})"),
        (["destination", "--missing", "complete"], "(ORD,{(LAX),(CMI)})"),
        (["destination", "--missing", "keep"], "(ORD,{(DFW),(CMI),(LAX)})"),
    ],
)
def test_rank_applies_missing_value_policy_and_length(
    cli, files, tmp_path, options, at_ord
):
    cli("rank", options[0], files, tmp_path / "out", *options[1:])
    assert max(read_lines(tmp_path / "out")) == at_ord


def test_rank_reads_only_matching_files_and_logs_schema(cli, files, tmp_path, caplog):
    cli("rank", "carrier", files, tmp_path / "out", "--pattern", "flights_[!2]")
    assert read_lines(tmp_path / "out") == ["(CMI,{(AA),(DL),(UA)})"]
    assert "struct<airport:string,carrier_rank:array<string>>" in caplog.text


def test_rank_inserts_preserves_file_and_line_order(cli, tmp_path):
    codes = [f"{number:02d}" for number in range(99, 9, -1)]
    for name, chunk in (("a", codes[:10]), ("b", codes[10:80]), ("c", codes[80:])):
        write_lines(
            tmp_path / "in" / name, ["log line", *(f"(ORD,{{({c})}})" for c in chunk)]
        )
    cli(
        "rank-inserts",
        "carrier",
        tmp_path / "in",
        tmp_path / "out",
        "--table",
        "air.ranks",
    )
    assert read_lines(tmp_path / "out") == [
        f"INSERT INTO air.ranks (airport, carrier_rank) VALUES ('ORD', ['{c}']);"
        for c in codes
    ]


def test_apply_rank_dumps_is_idempotent_and_keeps_latest_ranking(spark, cli, tmp_path):
    dumps = [(2, 1, "(ORD,{(UA)})"), (2, 5, "(ORD,{})")]
    dumps += [(1, 9, "(ORD,{(AA)})"), (1, 1, "(CMI,{(DL)})")]
    path = write_table(tmp_path / "dumps.parquet", "carrier_rank_dumps", dumps)
    for _ in range(2):
        cli("apply-rank-dumps", "carrier", path, tmp_path / "store")
        stored_df = ParquetStore(spark, str(tmp_path / "store")).read(CARRIERS.table)
        assert rows(stored_df) == [("CMI", ["DL"]), ("ORD", [])]


def test_publish_ranks_is_idempotent_and_preserves_other_airports(
    spark, cli, raw, tmp_path
):
    store = ParquetStore(spark, str(tmp_path / "store"))
    existing_rows = [("JFK", None), ("ORD", ["XX"])]
    schema = "airport string, carrier_rank array<string>"
    store.upsert(CARRIERS.table, create_df(spark, existing_rows, schema))
    for _ in range(2):
        cli("publish-ranks", raw, tmp_path / "cleaned", tmp_path / "store")
        assert dict(rows(store.read(CARRIERS.table))) == {
            "CMI": ["AA", "DL", "UA"],
            "DFW": ["AA"],
            "JFK": None,
            "LAX": ["AA"],
            "ORD": ["AA", "UA", "DL"],
        }
        assert dict(rows(store.read(DESTINATIONS.table)))["ORD"] == ["CMI", "LAX"]
    assert sorted(read_lines(next((tmp_path / "cleaned").iterdir()))) == sorted(
        FLIGHT_LINES
    )


def test_itinerary_pipeline_is_idempotent_and_supports_custom_rules(
    spark, cli, raw, tmp_path
):
    table = unique_name("flights")
    output_path = tmp_path / "itineraries"
    for _ in range(2):
        cli("raw-itineraries", raw, tmp_path, "--table", table)
        assert spark.table(table).count() == len(FLIGHT_LINES)
        assert rows(Table(spark, str(output_path)).read()) == ITINERARIES

    cli("itineraries", table, output_path, "--cutoff", "1230", "--gap-days", "1")
    next_day_itinerary = (START_DATE, "CMI", "ORD", "LAX", "AA", 13, "AA", 25)
    assert rows(Table(spark, str(output_path)).read()) == [next_day_itinerary]
    assert find_itineraries(spark.table(table), TripRules(year=2009)).isEmpty()


def test_refresh_matches_rebuild_and_writes_only_changed_stopovers(
    spark, cli, tmp_path, capsys
):
    june_lines = [
        "7,2008-06-01,AA,40,CMI,ORD,0700,0.00,0800,0.00",
        "2,2008-06-03,AA,41,ORD,LAX,1700,0.00,1900,0.00",
    ]
    worse_leg = "2,2008-06-03,DL,50,ORD,LAX,1800,0.00,2000,9.00"
    better_leg = "6,2008-03-01,DL,51,ORD,LAX,1800,0.00,2000,-9.00"
    late_lines = [worse_leg, better_leg, FLIGHT_LINES[0]]
    create_flights_df(spark, FLIGHT_LINES + june_lines).write.parquet(
        str(tmp_path / "history")
    )
    write_lines(tmp_path / "late" / "empty", [])
    command = (
        "refresh-itineraries",
        tmp_path / "history",
        tmp_path / "late",
        tmp_path / "store",
    )
    table = Table(spark, str(tmp_path / "store" / "itineraries"))

    cli(*command)
    files_before = set(table.read().inputFiles())
    write_lines(tmp_path / "late" / "flights_late", late_lines)
    cli(*command)
    files_after = set(table.read().inputFiles())
    assert "|2008-02-28|4|6|4|2|" in capsys.readouterr().out.replace(" ", "")
    assert files_before < files_after
    written_df = spark.read.parquet(*(files_after - files_before))
    assert rows(written_df.select("dep_date", "via")) == [(START_DATE, "ORD")] * 6

    cli(*command)
    with pytest.raises(ValueError, match="'cutoff': 1200"):
        cli(*command, "--cutoff", "1300")
    assert set(table.read().inputFiles()) == files_after
    assert_same_rows(
        table.read(),
        find_itineraries(
            create_flights_df(spark, FLIGHT_LINES + june_lines + late_lines)
        ),
    )


def test_trip_lookup_uses_daily_legs(spark, cli, history, tmp_path):
    cli("daily-legs", history, tmp_path / "legs")
    cli(
        "trip",
        tmp_path / "legs",
        START_DATE,
        "CMI",
        "ORD",
        "LAX",
        "--output",
        tmp_path / "trip",
    )
    trip_df = spark.read.parquet(str(tmp_path / "trip"))
    assert rows(trip_df.select("flight_num", "candidates")) == [
        (10, 3),
        (11, 3),
        (20, 2),
    ]


def test_export_reproduces_source_lines(cli, history, tmp_path):
    cli("export", history, tmp_path / "out")
    assert sorted(read_lines(tmp_path / "out")) == sorted(FLIGHT_LINES)


def test_export_load_round_trip_preserves_delay_precision(spark, cli, tmp_path):
    delays = [
        "14.996",
        "0.00390625",
        "-0.000000000000000000000000000000001",
        "123456789.125",
    ]
    lines = [
        f"4,2008-02-28,AA,10,CMI,ORD,0700,{delay},0800,{delay}" for delay in delays
    ]
    create_flights_df(spark, lines).write.parquet(str(tmp_path / "history"))
    table = unique_name("flights")
    cli("export", tmp_path / "history", tmp_path / "out")
    cli("load", tmp_path / "out", tmp_path / "tables", "--table", table)
    assert sorted(read_lines(tmp_path / "out")) == sorted(lines)
    assert rows(spark.table(table).select("arr_delay")) == sorted(
        (float(d),) for d in delays
    )


def test_clean_logs_count_of_lines_with_embedded_commas(cli, tmp_path, caplog):
    fields = FLIGHT_LINES[0].split(",")
    lines = [make_raw_line(fields), make_raw_line([*fields[:2], "X,D", *fields[3:]])]
    write_lines(tmp_path / "raw" / "a.csv", ["header", *lines])
    cli("clean", tmp_path / "raw", tmp_path / "out")
    assert f"1 lines in {tmp_path / 'out'} have a comma" in caplog.text


def test_merge_totals_counts_history_and_each_file_once(
    spark, cli, history, files, tmp_path
):
    for pattern in ("*_1", "*", "*"):
        cli("merge-totals", history, files, tmp_path / "totals", "--pattern", pattern)
    totals_df = MonthlyRouteTotals(spark, str(tmp_path / "totals")).read()
    assert rows(totals_df)[0] == (dt.date(2008, 2, 1), "CMI", "ORD", 4, 4, -62.0, -7.75)
    assert totals_df.filter("history_flights <> new_flights").isEmpty()


def test_validate_routes_each_row_to_exactly_one_table(
    spark, cli, messy_data, tmp_path
):
    cli(
        "validate",
        table_path(messy_data, "flights"),
        tmp_path / "passed",
        tmp_path / "failed",
    )
    valid_df, invalid_df = (
        Table(spark, str(tmp_path / name)).read() for name in ("passed", "failed")
    )
    assert_same_rows(
        valid_df.union(invalid_df.drop("broken_rules")), read_flights(spark, messy_data)
    )
    assert invalid_df.filter("size(broken_rules) = 0").isEmpty()
    assert not valid_df.isEmpty()


def test_report_prints_or_exports_results(spark, cli, sample_data, tmp_path, capsys):
    cli("report", "airport_traffic", sample_data, "--rows", "1")
    assert "QXH" in capsys.readouterr().out
    cli("report", "carrier_rank", sample_data, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_rank_rejects_zero_length(capsys):
    with pytest.raises(SystemExit):
        main(["rank", "carrier", "in", "out", "--length", "0"])
    assert "0 is not at least 1" in capsys.readouterr().err
