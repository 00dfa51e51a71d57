import pytest

from aerotally.sources.files import (
    StreamOptions,
    snapshot_flight_files,
    read_flight_lines,
    read_raw_fields,
)
from aerotally.streaming.runner import available_now_run
from tests.support import (
    FLIGHT_LINES,
    create_df,
    make_raw_line,
    rows,
    write_lines,
    write_table,
)

FILE_NAMES = ["flights_1", "flights_12", "flights_2.csv", "old flights_1"]


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("*", FILE_NAMES),
        ("flights_?", FILE_NAMES[:1]),
        ("flights_[!2]*", FILE_NAMES[:2]),
        ("*.txt", []),
    ],
)
def test_glob_matches_same_files_in_directory_and_table(
    spark, tmp_path, pattern, expected
):
    for name in FILE_NAMES:
        write_lines(tmp_path / "files" / name, ["x"])
    table = write_table(
        tmp_path / "files.parquet", "flight_lines", [(n, 1, "x") for n in FILE_NAMES]
    )
    for source in (str(tmp_path / "files"), table):
        assert rows(read_flight_lines(spark, source, pattern)) == [
            (name, "x") for name in expected
        ]


def test_suffix_filters_files_in_line_table(spark, tmp_path):
    line = make_raw_line(FLIGHT_LINES[0].split(","))
    lines = [
        (name, n, line) for name in ("a_3.csv", "a_13.csv", "a_3.CSV") for n in (1, 2)
    ]
    table = write_table(tmp_path / "raw.parquet", "ontime_raw", lines)
    assert rows(read_raw_fields(spark, table, "_3")) == [
        ("a_3.csv", *FLIGHT_LINES[0].split(","))
    ]


def test_batch_and_streaming_directory_reads_match_line_table(spark, tmp_path):
    raw = [make_raw_line(line.split(",")) for line in FLIGHT_LINES]
    files = {
        "blank_first.csv": ["", *raw[:2], "\t", "  "],
        "long.csv": raw,
        "one.csv": raw[:1],
    }
    for name, lines in files.items():
        write_lines(tmp_path / "raw" / name, lines)
    numbered = [
        (name, *entry) for name, lines in files.items() for entry in enumerate(lines, 1)
    ]
    table = write_table(tmp_path / "raw.parquet", "ontime_raw", numbered)
    expected = rows(read_raw_fields(spark, table))
    assert len(expected) == 3 + len(raw) - 1

    for split_bytes in (2000, 100_000):
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        session.conf.set("spark.sql.files.minPartitionNum", 1)
        session.conf.set("spark.sql.files.openCostInBytes", 0)
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
        assert rows(read_raw_fields(session, str(tmp_path / "raw"))) == expected
    stream = read_raw_fields(spark, str(tmp_path / "raw"), follow=StreamOptions())
    available_now_run(spark).append_files(
        stream, str(tmp_path / "out")
    ).awaitTermination()
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == expected


def test_directory_snapshot_opens_only_selected_files(spark, tmp_path):
    for name in ("new [1]", "known"):
        write_lines(tmp_path / name, ["x"])
    snapshot = snapshot_flight_files(spark, str(tmp_path))
    known_file, new_file = rows(snapshot.listing)
    assert known_file == (f"file:{tmp_path}/known",)
    (tmp_path / "known").unlink()
    assert rows(snapshot.read(create_df(spark, [new_file], "file string"))) == [
        ("new [1]", "x")
    ]
