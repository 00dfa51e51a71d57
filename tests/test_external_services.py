"""Tests for external services, using mocks for Kafka and Cassandra and a real SQLite database."""

import sys
from decimal import Decimal
from unittest.mock import Mock

import pytest

from aerotally.schema import CARRIERS, MESSAGE_SCHEMA, ROUTE_DELAY_TABLE
from aerotally.sinks.database import DatabaseStore, read_sqlite
from aerotally.sinks.serving import open_store
from aerotally.sources.messages import read_message_stream
from aerotally.streaming.runner import StreamRun
from tests.support import BASE_TIMESTAMP, assert_same_rows, create_df, rows


def test_write_rows_limits_batch_size_and_retries_failed_batch():
    connection = Mock(**{"write.side_effect": [None, TimeoutError, None, None]})
    connect = Mock(side_effect=[ConnectionError, connection, connection])
    DatabaseStore(connect, batch_rows=2, first_pause_seconds=0).write_rows(
        "t", ["n"], range(5)
    )
    assert [call.args[2] for call in connection.write.mock_calls] == [
        (0, 1),
        (2, 3),
        (2, 3),
        (4,),
    ]
    assert connection.close.call_count == 2


def test_write_rows_raises_when_retries_are_exhausted():
    connection = Mock(**{"write.side_effect": TimeoutError})
    store = DatabaseStore(lambda: connection, attempts=3, first_pause_seconds=0)
    with pytest.raises(TimeoutError):
        store.write_rows("t", ["n"], range(5))
    assert connection.write.call_count == connection.close.call_count == 3


def test_write_rows_does_not_connect_for_empty_partition():
    connect = Mock()
    DatabaseStore(connect).write_rows("t", ["n"], [])
    connect.assert_not_called()


def test_executors_upsert_into_sqlite(spark, tmp_path):
    path = str(tmp_path / "serving.sqlite")
    store = open_store(spark, f"sqlite:{path}")
    schema = "source string, destination string, mean_arrival_delay decimal(18,4)"
    initial_df = create_df(spark, [("A", "B", Decimal(1)), ("A", "C", None)], schema)
    store.upsert(ROUTE_DELAY_TABLE, initial_df)
    store.upsert(
        ROUTE_DELAY_TABLE, create_df(spark, [("A", "B", Decimal("-2.5"))], schema)
    )
    stored_df = read_sqlite(spark, path, ROUTE_DELAY_TABLE, initial_df.columns)
    assert rows(stored_df) == [("A", "B", "-2.5000"), ("A", "C", None)]


def test_cassandra_sink_prepares_insert_once_and_awaits_all_writes(spark, monkeypatch):
    client = Mock()
    monkeypatch.setitem(sys.modules, "cassandra", Mock())
    monkeypatch.setitem(sys.modules, "cassandra.cluster", client)
    store = open_store(spark, "cassandra://one.example,two.example/flights")
    rankings = [("ORD", ["AA"]), ("CMI", [])]
    store.write_rows(CARRIERS.table, ["airport", CARRIERS.column], rankings)

    client.Cluster.assert_called_once_with(["one.example", "two.example"])
    cluster = client.Cluster.return_value
    cluster.connect.assert_called_once_with("flights")
    session = cluster.connect.return_value
    session.prepare.assert_called_once_with(
        "INSERT INTO carrier_rank_by_airport (airport, carrier_rank) VALUES (?, ?)"
    )
    assert [call.args[1] for call in session.execute_async.call_args_list] == rankings
    assert session.execute_async.return_value.result.call_count == 2
    cluster.shutdown.assert_called_once()


@pytest.mark.parametrize(("ends", "start"), [(None, "earliest"), (Mock(), "latest")])
def test_kafka_source_subscribes_once_and_maps_to_message_schema(spark, ends, start):
    mock_spark = Mock()
    reader = mock_spark.readStream.format.return_value
    reader.options.return_value.load.return_value = create_df(
        spark,
        [(b"k", b"v", "flights", 3, 17, BASE_TIMESTAMP)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    messages_df = read_message_stream(
        mock_spark, "kafka://one.example:9092,two.example:9092/flights", ends
    )

    mock_spark.readStream.format.assert_called_once_with("kafka")
    options = reader.options.call_args.kwargs
    assert options["kafka.bootstrap.servers"] == "one.example:9092,two.example:9092"
    assert options["subscribe"] == "flights"
    assert options["startingOffsets"] == start
    expected_df = create_df(
        spark, [(17, 3, BASE_TIMESTAMP, b"k", b"v")], MESSAGE_SCHEMA
    )
    assert messages_df.dtypes == expected_df.dtypes
    assert_same_rows(messages_df, expected_df)


def test_send_to_topic_writes_lines_as_message_values():
    lines_df = Mock()
    StreamRun("progress").send_to_topic(lines_df, "one.example:9092", "flights")
    lines_df.selectExpr.assert_called_once_with("line AS value")
    writer = lines_df.selectExpr.return_value.writeStream.format
    writer.assert_called_once_with("kafka")
    options = writer.return_value.options.call_args.kwargs
    assert options == {
        "kafka.bootstrap.servers": "one.example:9092",
        "topic": "flights",
    }
