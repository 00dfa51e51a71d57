"""Decompose departure delay into carrier and airport effects."""

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, split

from aerotally.operators.filters import has_values
from aerotally.operators.totals import merge_totals, delay_totals
from aerotally.sources.dataset import read_flights
from aerotally.workspace import materialize

_NO_LIMIT = 2**31 - 1


def fit_delay_effects(flights: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Fit a ridge regression of departure delay on carrier and origin, one ``effect`` per code.

    The fit uses one weighted row per carrier and origin, which gives the same solution as one row
    per flight. The L2 penalty is applied as an extra row per code that shrinks its effect towards
    zero.
    """
    departed = flights.filter(has_values("dep_delay"))
    terms_col = expr("array('carrier ' || carrier, 'airport ' || origin)")
    totals = materialize(delay_totals(departed, ["carrier", "origin"], "dep_delay"))
    totals = totals.withColumn("terms", terms_col)
    term_totals = merge_totals(
        totals.select(explode("terms").alias("term"), "flights", "total_dep_delay"),
        ["term"],
    )
    global_mean = totals.agg(F.sum("total_dep_delay") / F.sum("flights")).first()[0]
    if global_mean is None:
        fitted = term_totals.withColumn("effect", lit(0.0))
    else:
        observed = totals.select(
            "terms", col("mean_dep_delay") - global_mean, "flights"
        )
        penalty_rows = term_totals.select(array("term"), lit(0.0), lit(penalty))
        effects = _solve_least_squares(
            observed.union(penalty_rows).toDF("terms", "label", "weight")
        )
        fitted = term_totals.join(effects, "term")
    kind_and_code = split("term", " ", 2)
    return fitted.select(
        kind_and_code[0].alias("kind"),
        kind_and_code[1].alias("code"),
        "flights",
        (col("total_dep_delay") / col("flights")).alias("mean_dep_delay"),
        "effect",
    )


def carrier_airport_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the minutes of departure delay attributable to each carrier and each airport."""
    return fit_delay_effects(read_flights(spark, data_dir))


def _solve_least_squares(equations: DataFrame) -> DataFrame:
    """Fit an ``effect`` per ``term`` so the sum over a row's ``terms`` approximates ``label``."""
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=_NO_LIMIT
    )
    vectorizer_model = vectorizer.fit(equations)
    solver = LinearRegression(
        weightCol="weight", fitIntercept=False, maxIter=1000, tol=1e-12
    )
    effects = solver.fit(vectorizer_model.transform(equations)).coefficients.toArray()
    solution = pa.table({"term": vectorizer_model.vocabulary, "effect": effects})
    return equations.sparkSession.createDataFrame(solution)
