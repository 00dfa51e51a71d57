"""Logistic regression model for the probability that a scheduled flight arrives late."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, explode, lit

from aerotally.functions.clock import clock_hour, weekday
from aerotally.models.quality import evaluate_classifier
from aerotally.models.training import FIRST_SCORED_YEAR, is_training_date
from aerotally.operators.broadcast import broadcast_if_small
from aerotally.operators.filters import has_values
from aerotally.operators.multisets import count_copies
from aerotally.schema import LATE_MINUTES, ROUTE
from aerotally.sources.dataset import read_flights
from aerotally.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)

# The model's only inputs. None depends on the flight's outcome, which avoids target leakage.
SCHEDULE_FEATURES = ("carrier", "origin", "weekday", "dep_hour")

# L2 penalty in units of flights, so that it only has a noticeable effect on rare categories.
_REGULARIZATION_STRENGTH = 10.0


def build_labelled_schedules(flights: DataFrame) -> DataFrame:
    """Keep arrived flights with a full schedule, deriving :data:`SCHEDULE_FEATURES` and ``late``."""
    return flights.filter(
        has_values("dep_date", "carrier", *ROUTE, "dep_time", "arr_delay")
    ).withColumns(
        {
            "weekday": weekday("dep_date"),
            "dep_hour": clock_hour("dep_time"),
            "late": col("arr_delay") >= LATE_MINUTES,
        }
    )


def aggregate_schedules(schedules: DataFrame, *extra_cols: str) -> DataFrame:
    """Group :func:`build_labelled_schedules` output by features and label, counting ``copies``."""
    return materialize(
        count_copies(schedules.select(*extra_cols, *SCHEDULE_FEATURES, "late"))
    )


def train(schedule_counts: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the output of :func:`aggregate_schedules`."""
    # Add one featureless example per class so that the fit is defined even if a class is absent.
    prior = schedule_counts.sparkSession.range(0, 2, 1, 1).selectExpr(
        "id = 1 AS late", "1 AS copies"
    )
    examples = schedule_counts.unionByName(prior, allowMissingColumns=True).withColumns(
        {"label": col("late").cast("int"), "terms": _feature_terms()}
    )
    num_flights = examples.agg(F.sum("copies")).first()[0]
    # Collects one term per code, weekday and hour, i.e. one per model coefficient.
    vocabulary = [
        term for (term,) in examples.select(explode("terms")).distinct().collect()
    ]
    stages = [
        CountVectorizerModel.from_vocabulary(sorted(vocabulary), "terms", "features"),
        LogisticRegression(
            weightCol="copies",
            regParam=_REGULARIZATION_STRENGTH / num_flights,
            standardization=False,
            tol=1e-5,
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def score(model: PipelineModel, schedules: DataFrame) -> DataFrame:
    """Add each schedule's ``probability`` of arriving late. Unseen categories are allowed."""
    late_probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(schedules.withColumn("terms", _feature_terms())).select(
        *schedules.columns, late_probability
    )


def train_and_score(
    flights: DataFrame, model_path: str, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Train on years before ``first_scored_year``, save and reload the model, and score the rest.

    Each distinct schedule is scored once, and the probabilities are joined back to the flights.
    Evaluation metrics for the scored flights are logged and saved with the model as JSON.
    """
    schedules = build_labelled_schedules(flights)
    is_training = is_training_date(first_scored_year)
    train(aggregate_schedules(schedules.filter(is_training))).save(model_path)

    holdout = schedules.filter(~is_training)
    scored = materialize(
        score(PipelineModel.load(model_path), aggregate_schedules(holdout))
    )
    metrics = materialize(evaluate_classifier(scored))
    metrics.write.json(f"{model_path}/quality")
    log.info("late-arrival model on later flights: %s", metrics.first().asDict())

    probabilities = broadcast_if_small(
        scored.select(*SCHEDULE_FEATURES, "probability").distinct()
    )
    return holdout.join(probabilities, list(SCHEDULE_FEATURES)).select(
        "dep_date", "carrier", "flight_num", *ROUTE, "dep_time", "late", "probability"
    )


def predict_late_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late-arrival probabilities for flights from 2009 on, training on earlier flights."""
    return train_and_score(
        read_flights(spark, data_dir), scratch_folder(spark, "late_model")
    )


def _feature_terms() -> Column:
    return array(*(concat_ws("=", lit(name), name) for name in SCHEDULE_FEATURES))
