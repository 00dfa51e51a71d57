"""Forward as-of join: match each row to the next event after it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    desc_nulls_first,
    floor,
    isnotnull,
    isnull,
    last,
    lit,
    spark_partition_id,
    struct,
    when,
)

from aerotally.functions.clock import MINUTES_PER_DAY
from aerotally.operators.partitions import detect_skewed_groups, estimate_num_partitions
from aerotally.workspace import materialize

# Long enough that few probes must look beyond it, short enough to spread a hot key over many tasks.
_DAYS_PER_BUCKET = 30


def join_next_event(
    timeline: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Match each probe row to the first event with the same key and a strictly later ``minute``.

    ``timeline`` must have non-null ``keys`` and an integer ``minute``. Rows with non-null
    ``details`` are events, and their remaining columns are null; all other rows are probes. Returns
    the distinct probes with their ``copies``, plus ``next_minute`` and ``next_details``, which are
    null if no event follows. Ties between simultaneous events go to the lowest ``details``.

    Rows are repartitioned into ``tasks`` partitions before they are grouped or sorted; by default,
    that number is estimated by counting the timeline. Matching within month-long time buckets
    resolves most probes in one shuffle. Only unmatched probes and each bucket's first event are
    shuffled again.

    An initial count over keys and minutes detects skewed buckets. These are read separately,
    pre-aggregated per input partition to spread heavily duplicated rows, and then matched by day.
    """
    tasks = tasks or estimate_num_partitions(timeline)
    probe_cols = [name for name in timeline.columns if name != "details"]
    is_skewed = detect_skewed_groups(
        timeline, [*keys, _time_bucket(_DAYS_PER_BUCKET)], tasks
    )
    unskewed = timeline if is_skewed is None else timeline.filter(~is_skewed)
    bucket_results = materialize(
        _match_within_buckets(unskewed, keys, probe_cols, tasks)
    )
    matched = bucket_results.filter(isnotnull("_next")).select(
        *probe_cols, "copies", "_next"
    )
    # A bucket's first event has already been matched to all eligible probes on its own day.
    remaining = (
        bucket_results.filter(isnull("_next"))
        .drop("_next")
        .withColumn("_walk", isnull("details"))
    )
    if is_skewed is not None:
        skewed = _reduce_within_partitions(
            timeline.filter(is_skewed), keys, probe_cols, tasks
        )
        remaining = remaining.unionByName(
            materialize(skewed).withColumn("_walk", lit(True))
        )
    return (
        matched.unionByName(_match_by_day(remaining, keys, probe_cols, tasks))
        .select(*probe_cols, "copies", "_next.*")
        .toDF(*probe_cols, "copies", "next_minute", "next_details")
    )


def _match_within_buckets(
    timeline: DataFrame, keys: Sequence[str], probe_cols: Sequence[str], tasks: int
) -> DataFrame:
    """Return each bucket's first event, and its probes with their ``_next`` event in it, if any."""
    bucket_keys = [*keys, "_stretch"]
    bucket_id = _time_bucket(_DAYS_PER_BUCKET)
    bucketed = timeline.repartition(tasks, *keys, bucket_id).withColumn(
        "_stretch", bucket_id
    )
    is_probe = isnull("details")
    bucket_window = _descending_window(bucket_keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_minute = F.min(when(~is_probe, col("minute"))).over(bucket_window)
    annotated = bucketed.withColumns(
        {
            "_next": when(is_probe, _next_event(bucket_keys)),
            "_first": first_minute,
            "copies": lit(1),
        }
    )
    probes_and_first_events = annotated.filter(
        is_probe | (col("minute") == col("_first"))
    )
    return _deduplicate_timeline(
        probes_and_first_events, ["_stretch", *probe_cols, "_next"]
    ).drop("_stretch")


def _reduce_within_partitions(
    timeline: DataFrame, keys: Sequence[str], probe_cols: Sequence[str], tasks: int
) -> DataFrame:
    """Deduplicate the rows of each input partition independently."""
    salted = timeline.withColumns(
        {"_day": _time_bucket(1), "_split": spark_partition_id()}
    )
    repartitioned = salted.repartition(tasks, "_day", *keys, "_split").withColumn(
        "copies", lit(1)
    )
    return _deduplicate_timeline(repartitioned, ["_day", *probe_cols, "_split"]).drop(
        "_day", "_split"
    )


def _match_by_day(
    timeline: DataFrame, keys: Sequence[str], probe_cols: Sequence[str], tasks: int
) -> DataFrame:
    """Match probes to their ``_next`` event, handling hot keys and arbitrarily long gaps.

    Each day with a probe is processed independently, with the first event of any later day added
    as a boundary row. Events not flagged ``_walk`` are only used as boundary rows for earlier days.
    """
    day_keys = ["_day", *keys]
    timeline = timeline.withColumn("_day", _time_bucket(1))
    later_days = Window.partitionBy(*keys).orderBy(desc("_day"))
    later_days = later_days.rowsBetween(Window.unboundedPreceding, -1)
    boundary_events = (
        timeline.groupBy(*day_keys)
        .agg(
            F.min(_event()).alias("_first"),
            bool_or(isnull("details")).alias("_has_probe"),
        )
        .withColumn("_next", F.min("_first").over(later_days))
        .filter(col("_has_probe") & isnotnull("_next"))
        .select(*day_keys, "_next.*")
    )
    daily_timeline = timeline.filter("_walk").unionByName(
        boundary_events, allowMissingColumns=True
    )
    return (
        _deduplicate_timeline(
            daily_timeline.repartition(tasks, *day_keys), ["_day", *probe_cols]
        )
        .withColumn("_next", _next_event(day_keys))
        .filter(isnull("details"))
        .select(*probe_cols, "copies", "_next")
    )


def _time_bucket(days: int) -> Column:
    return floor(col("minute") / (days * MINUTES_PER_DAY))


def _event() -> Column:
    return when(isnotnull("details"), struct("minute", "details"))


def _descending_window(partition_cols: Sequence[str]) -> WindowSpec:
    # Within a minute, probes sort before events so they cannot match them; the lowest event is last.
    order = desc("minute"), desc_nulls_first("details")
    return Window.partitionBy(*partition_cols).orderBy(*order)


def _next_event(partition_cols: Sequence[str]) -> Column:
    """Return a probe's next event within its window partition."""
    return last(_event(), True).over(
        _descending_window(partition_cols).rowsBetween(Window.unboundedPreceding, 0)
    )


def _deduplicate_timeline(timeline: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Reduce each group to one probe with summed ``copies`` and the event with lowest ``details``."""
    grouped = timeline.groupBy(*group_cols, isnull("details").alias("_is_probe"))
    aggregates = F.sum("copies").alias("copies"), F.min("details").alias("details")
    return grouped.agg(*aggregates).drop("_is_probe")
