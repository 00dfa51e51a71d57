"""Streaming flight scoring with thresholds and models fitted on historical data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from aerotally.functions.clock import month_start, utc_date
from aerotally.models.arrival_delay import fit_arrival_model, predict_arrival
from aerotally.models.late_arrival import (
    SCHEDULE_FEATURES,
    build_labelled_schedules,
    aggregate_schedules,
)
from aerotally.models.late_counts import COUNT_KEYS, count_outcomes, score_incrementally
from aerotally.models.quality import evaluate_classifier
from aerotally.operators.broadcast import broadcast_if_small
from aerotally.operators.filters import has_values
from aerotally.operators.quantiles import exact_percentile
from aerotally.operators.records import parse_messages
from aerotally.schema import LATE_MINUTES, ROUTE
from aerotally.sinks.table import Batch, Table
from aerotally.sources.dataset import read_flights
from aerotally.sources.messages import read_dataset_stream
from aerotally.streaming.runner import StreamRun, available_now_run
from aerotally.workspace import scratch_folder

_MESSAGE_ID = ("msg_partition", "msg_offset")


def start_delay_alerts(
    history: DataFrame,
    messages: DataFrame,
    output_path: str,
    run: StreamRun,
    percentile: int = 95,
) -> StreamingQuery:
    """Append an alert for each late arrival whose delay exceeds its route's ``percentile``.

    Thresholds are computed from ``history`` on the first start and saved in the checkpoint
    directory, so a batch replayed after a restart produces the same alerts.
    """
    arrivals = history.filter(has_values(*ROUTE, "arr_delay"))
    thresholds = _get_or_fit(
        Table(messages.sparkSession, run.stage("thresholds").checkpoint),
        lambda: exact_percentile(arrivals, ROUTE, "arr_delay", percentile, "threshold"),
    )
    delay = col("arr_delay")
    alerts = (
        parse_messages(messages)
        .filter(delay >= LATE_MINUTES)
        .join(broadcast_if_small(thresholds), list(ROUTE))
        .filter(delay > col("threshold"))
        .select(*_MESSAGE_ID, "carrier", *ROUTE, delay, "threshold")
    )
    return run.stage("stream").append_files(alerts, output_path)


def start_arrival_predictions(
    history: DataFrame,
    messages: DataFrame,
    model_path: str,
    output_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Append a predicted arrival delay to ``output_path`` for each message with a departure delay.

    Loads the model from ``model_path``, first fitting it on ``history`` if it does not exist.
    """
    model_table = Table(messages.sparkSession, model_path)
    model = _get_or_fit(model_table, lambda: fit_arrival_model(history))
    predictions = predict_arrival(model, parse_messages(messages))
    columns = (*_MESSAGE_ID, "dep_delay", "arr_delay", "predicted_arr_delay")
    return run.append_files(predictions.select(*columns), output_path)


def start_online_model(
    messages: DataFrame, model_path: str, output_path: str, run: StreamRun
) -> StreamingQuery:
    """Train the late-arrival model at ``model_path`` online and write metrics to ``output_path``.

    Each batch is scored before it is used for training (prequential evaluation), so metrics only
    cover unseen flights. A backlog spanning several months is processed this way month by month.
    """
    spark = messages.sparkSession
    model_table = Table(spark, model_path, COUNT_KEYS)
    metrics_table = Table(spark, output_path)

    def score_then_train(schedules: DataFrame, batch: Batch) -> None:
        aggregated = aggregate_schedules(schedules, "month")
        counts = batch_counts = count_outcomes(aggregated, "month")
        if model_table.exists():
            counts = batch_counts.unionByName(
                model_table.read(), allowMissingColumns=True
            )
        metrics = evaluate_classifier(
            score_incrementally(aggregated, "month", counts), "month"
        )
        # Write metrics first: a replay cannot reproduce them once the model has been updated.
        metrics_table.append(
            metrics.selectExpr(f"bigint({batch.number}) AS batch", "*"), batch
        )
        model_table.add(batch_counts.drop("month"), batch)

    month = month_start(utc_date("msg_time")).alias("month")
    schedules = build_labelled_schedules(parse_messages(messages))
    return run.for_each_batch(
        schedules.select(month, *SCHEDULE_FEATURES, "late"), score_then_train
    )


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages whose arrival delay is unusually high for their route's history."""
    history = read_flights(spark, data_dir)
    messages = read_dataset_stream(spark, data_dir)
    output_path = scratch_folder(spark, "alerts")
    start_delay_alerts(
        history, messages, output_path, available_now_run(spark)
    ).awaitTermination()
    return spark.read.parquet(output_path)


def stream_predict_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each message's arrival delay from its departure delay and route."""
    history = read_flights(spark, data_dir)
    messages = read_dataset_stream(spark, data_dir)
    model_path = scratch_folder(spark, "arrival_model")
    output_path = scratch_folder(spark, "predictions")
    start_arrival_predictions(
        history, messages, model_path, output_path, available_now_run(spark)
    ).awaitTermination()
    return spark.read.parquet(output_path)


def stream_online_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly evaluation metrics for the online late-arrival model."""
    model_path = scratch_folder(spark, "late_counts")
    output_path = scratch_folder(spark, "model_quality")
    messages = read_dataset_stream(spark, data_dir)
    start_online_model(
        messages, model_path, output_path, available_now_run(spark)
    ).awaitTermination()
    return Table(spark, output_path).read()


def _get_or_fit(table: Table, fit: Callable[[], DataFrame]) -> DataFrame:
    if not table.exists():
        table.overwrite(fit())
    return table.read()
