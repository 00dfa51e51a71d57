"""Evaluation metrics for predicted probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lit,
    ln,
    try_divide,
    when,
)

# Probabilities are first ranked within this many bins, so that no task has to hold them all.
_BINS = 10_000
_SUM_COLUMNS = ("late", "punctual", "expected", "loss")

# Count concordant pairs: (late, punctual) pairs in which the late flight has the higher
# probability. Rows are scanned by ascending probability, with ``passed`` as the running count of
# punctual flights. Each row also contributes the pairs already counted within it.
_CONCORDANT_PAIRS_SQL = """
    aggregate(
        sort_array(collect_list(struct(probability, late, punctual, pairs))),
        struct(0D AS passed, 0D AS pairs),
        (sofar, next) -> struct(
            sofar.passed + next.punctual AS passed,
            sofar.pairs + next.late * sofar.passed + next.pairs AS pairs
        )
    ).pairs
"""


def evaluate_classifier(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Evaluate ``probability`` against the ``late`` label, overall or grouped by ``group_cols``.

    Each row is weighted by ``copies``. ``auc`` is the exact area under the ROC curve, with ties
    counted as half; it is null if only one class is present.
    """
    late = col("late")
    probability = col("probability")
    copies = col("copies")
    likelihood = greatest(
        when(late, probability).otherwise(1 - probability), lit(1e-15)
    )
    totals_by_probability = scored.groupBy(*group_cols, probability).agg(
        F.sum(copies * late.cast("int")).alias("late"),
        F.sum(copies * (~late).cast("int")).alias("punctual"),
        F.sum(copies * probability).alias("expected"),
        F.sum(copies * -ln(likelihood)).alias("loss"),
    )
    bins = (
        totals_by_probability.withColumn("pairs", late * (col("punctual") / 2))
        .groupBy(*group_cols, floor(probability * _BINS))
        .agg(F.min(probability), expr(_CONCORDANT_PAIRS_SQL), *map(F.sum, _SUM_COLUMNS))
        .toDF(*group_cols, "bin", "probability", "pairs", *_SUM_COLUMNS)
    )
    total_flights = F.sum(late + col("punctual"))
    total_pairs = F.sum(late).cast("double") * F.sum("punctual")
    return bins.groupBy(*group_cols).agg(
        coalesce(total_flights, lit(0)).alias("flights"),
        (F.sum(late) / total_flights).alias("late_share"),
        (F.sum("expected") / total_flights).alias("mean_probability"),
        (F.sum("loss") / total_flights).alias("log_loss"),
        try_divide(expr(_CONCORDANT_PAIRS_SQL), total_pairs).alias("auc"),
    )
