import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from aerotally.sinks.ledger import open_delivery
from aerotally.sinks.table import Batch, Table, replace_by_key_sql
from aerotally.sources.files import SourceSnapshot
from tests.support import create_df, rows

JANUARY = dt.date(2008, 1, 5)
LATE_JANUARY = dt.date(2008, 1, 30)
MARCH = dt.date(2008, 3, 1)


def create_dated_df(spark, *data):
    return create_df(spark, data, "day date, n bigint")


@pytest.fixture
def monthly(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), ["day"], date_column="day")
    table.overwrite(
        create_dated_df(spark, (JANUARY, 1), (LATE_JANUARY, 2), (MARCH, 3), (None, 4))
    )
    return table


def test_read_before_first_write_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, tmp_path):
    schema = "airport string, codes array<string>"
    table = Table(spark, str(tmp_path), ["airport"])
    table.upsert(
        create_df(
            spark, [("CMI", None), ("ORD", ["AA", "UA"]), ("DFW", ["AA"])], schema
        )
    )
    for _ in range(2):
        table.upsert(
            create_df(spark, [("ORD", ["UA"]), ("LAX", []), ("DFW", None)], schema)
        )
        assert rows(table.read()) == [
            ("CMI", None),
            ("DFW", None),
            ("LAX", []),
            ("ORD", ["UA"]),
        ]


def test_batch_is_applied_once_per_writer_even_after_reopening(spark, monthly):
    monthly.add(create_dated_df(spark, (MARCH, 10)), Batch("one", 0))
    reopened = Table(spark, monthly.path, ["day"], date_column="day")
    reopened.add(create_dated_df(spark, (MARCH, 10)), Batch("one", 0))
    reopened.append(create_dated_df(spark, (MARCH, 10)), Batch("one", 0))
    reopened.add(create_dated_df(spark, (MARCH, 100), (None, 1)), Batch("another", 0))
    assert rows(reopened.read()) == [
        (None, 5),
        (JANUARY, 1),
        (LATE_JANUARY, 2),
        (MARCH, 113),
    ]


def test_upsert_rewrites_only_affected_partitions(spark, monthly):
    original_files = set(monthly.read().inputFiles())
    monthly.upsert(create_dated_df(spark, (MARCH, 30)))
    replaced_files = original_files - set(monthly.read().inputFiles())
    assert [Path(file).parent.name for file in replaced_files] == [
        "stored_period=2008-03"
    ]


def test_superseded_partitions_are_listed_as_unused(spark, cli, monthly, capsys):
    monthly.upsert(create_dated_df(spark, (MARCH, 30)))
    cli("unused", monthly.path)
    [unused_dir] = capsys.readouterr().out.splitlines()
    assert rows(spark.read.parquet(unused_dir)) == [(MARCH, 3)]


def test_date_range_read_prunes_partitions(monthly):
    january_df = monthly.read_between(dt.date(2008, 1, 20), dt.date(2008, 2, 28))
    assert rows(january_df) == [(LATE_JANUARY, 2)]
    assert len(january_df.inputFiles()) == 1


def test_recorded_changes_are_merged_on_read_and_compacted_later(spark, monthly):
    table = Table(spark, monthly.path, date_column="day", fold_after=3)
    base_files = set(table.read().inputFiles())
    table.record(
        create_dated_df(spark, (JANUARY, 7), (JANUARY, 7)),
        replace_by_key_sql("day"),
        Batch("job", 0),
    )
    table.record(
        create_dated_df(spark, (MARCH, 0)), replace_by_key_sql("day"), Batch("job", 0)
    )
    table.record(
        create_dated_df(spark, (JANUARY, 8)), replace_by_key_sql("day"), Batch("job", 1)
    )
    current_df = Table(spark, table.path).read()
    assert rows(current_df) == [(None, 4), (JANUARY, 8), (LATE_JANUARY, 2), (MARCH, 3)]
    assert base_files < set(current_df.inputFiles())

    table.record(
        create_dated_df(spark, (LATE_JANUARY, 9)),
        replace_by_key_sql("day"),
        Batch("job", 2),
    )
    assert rows(table.read()) == [
        (None, 4),
        (JANUARY, 8),
        (LATE_JANUARY, 9),
        (MARCH, 3),
    ]
    rewritten_files = base_files ^ set(table.read().inputFiles())
    assert {Path(file).parent.name for file in rewritten_files} == {
        "stored_period=2008-01"
    }


def test_appends_are_compacted_and_empty_append_creates_no_data_dir(spark, tmp_path):
    table = Table(spark, str(tmp_path), retention_seconds=0)
    table.append(create_dated_df(spark), Batch("job", 0))
    assert table.read().isEmpty()
    assert not list(tmp_path.glob("rows_*"))
    for batch_id in range(1, 18):
        table.append(create_dated_df(spark, (MARCH, batch_id)), Batch("job", batch_id))
    assert rows(table.read()) == [(MARCH, batch_id) for batch_id in range(1, 18)]
    assert len(list(tmp_path.glob("rows_*"))) == 3
    assert len(list(tmp_path.glob("_versions/*.json"))) == 1


def test_compaction_triggered_by_empty_append_preserves_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("aerotally.sinks.table._FOLDERS_PER_MERGE", 2)
    table = Table(spark, str(tmp_path), retention_seconds=0)
    table.append(create_dated_df(spark, (MARCH, 1)), Batch("job", 0))
    table.append(create_dated_df(spark), Batch("job", 1))
    assert rows(table.read()) == [(MARCH, 1)]
    assert len(list(tmp_path.glob("rows_*"))) == 1


def test_upsert_rejects_mismatched_partitioning(spark, monthly):
    daily_table = Table(spark, monthly.path, ["day"], date_column="day", period="day")
    with pytest.raises(ValueError, match="'period': 'month'"):
        daily_table.upsert(create_dated_df(spark, (MARCH, 30)))
    assert rows(daily_table.read()) == rows(monthly.read())


def test_compaction_preserves_rows_partitioning_and_committed_batches(
    spark, cli, monthly
):
    monthly.append(create_dated_df(spark, (MARCH, 5)), Batch("job", 0))
    original_rows = rows(monthly.read())
    cli("compact", monthly.path)
    monthly.append(create_dated_df(spark, (MARCH, 5)), Batch("job", 0))
    assert rows(monthly.read()) == original_rows
    assert len(monthly.read_dates({MARCH}).inputFiles()) == 1


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, monthly):
    original_rows = rows(monthly.read())
    batch = Batch("job", 0)

    def failing_merge(existing_df, updates_df):
        return existing_df.withColumn("n", raise_error("disk full").cast("bigint"))

    with pytest.raises(PySparkException, match="disk full"):
        monthly.merge(create_dated_df(spark, (MARCH, 1)), failing_merge, batch)
    assert rows(monthly.read()) == original_rows
    monthly.add(create_dated_df(spark, (MARCH, 1)), batch)
    assert (MARCH, 4) in rows(monthly.read())


def test_reads_have_snapshot_isolation(spark, monthly):
    snapshot_df = monthly.read()
    monthly.overwrite(create_dated_df(spark))
    assert (snapshot_df.count(), monthly.read().count()) == (4, 0)


def test_writer_deletes_only_its_own_superseded_files(spark, tmp_path):
    Table(spark, str(tmp_path)).overwrite(create_dated_df(spark, (MARCH, 0)))
    previous_run_paths = set(tmp_path.rglob("*"))
    table = Table(spark, str(tmp_path), retention_seconds=0)
    for n in range(3):
        table.overwrite(create_dated_df(spark, (MARCH, n)))
    table.append(create_dated_df(spark, (MARCH, 9)))
    assert rows(table.read()) == [(MARCH, 2), (MARCH, 9)]
    assert previous_run_paths <= set(tmp_path.rglob("*"))
    assert len(list(tmp_path.glob("rows_*"))) == 3


def test_data_dir_is_deleted_once_all_its_partitions_are_superseded(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["day"], date_column="day", retention_seconds=0)
    table.upsert(create_dated_df(spark, (JANUARY, 1), (MARCH, 1)))
    [first_data_dir] = tmp_path.glob("rows_*")
    table.upsert(create_dated_df(spark, (MARCH, 2)))
    assert rows(table.read()) == [(JANUARY, 1), (MARCH, 2)]
    table.upsert(create_dated_df(spark, (JANUARY, 3)))
    assert rows(table.read()) == [(JANUARY, 3), (MARCH, 2)]
    assert not first_data_dir.exists()


def test_files_are_marked_processed_only_after_batch_commit(spark, tmp_path):
    table = Table(spark, str(tmp_path))

    def ingest_files(file_names, commit=True):
        lines_df = create_df(spark, [(name,) for name in file_names], "file string")
        snapshot = SourceSnapshot(
            lines_df.distinct(),
            lambda files_df: lines_df.join(files_df, "file", "left_semi"),
        )
        new_lines_df, batch = open_delivery(snapshot, table)
        if commit:
            table.append(new_lines_df, batch)

    ingest_files("aa")
    ingest_files("abc", commit=False)
    ingest_files("ab")
    ingest_files("bc")
    assert rows(table.read()) == [("a",), ("a",), ("b",), ("c",)]
