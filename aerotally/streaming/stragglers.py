"""Logging for late rows dropped by a watermark."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener, listener

log = logging.getLogger(__name__)


def register_late_data_listener(spark: SparkSession, query: StreamingQuery) -> None:
    """Log a warning for each batch of ``query`` that drops rows older than the watermark.

    Spark counts dropped rows after per-batch aggregation, so one may represent several messages.
    """
    spark.streams.addListener(_LateDataListener(spark, query.runId))


class _LateDataListener(StreamingQueryListener):
    def __init__(self, spark: SparkSession, run_id: str) -> None:
        self._streams = spark.streams
        self._run_id = run_id

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        dropped = sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        if dropped and str(progress.runId) == self._run_id:
            log.warning(
                "batch %d dropped %d rows behind the watermark",
                progress.batchId,
                dropped,
            )

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        if str(event.runId) == self._run_id:
            self._streams.removeListener(self)
