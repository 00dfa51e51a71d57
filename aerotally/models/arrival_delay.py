"""Predict arrival delay from departure delay.

Time lost or recovered in the air is modeled as a linear function of departure delay, plus a
per-route offset because some schedules have more slack than others. Some records are off by a full
day, so the fit minimises the Huber loss, which penalises large errors linearly, not quadratically.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from aerotally.operators.broadcast import broadcast_if_small
from aerotally.operators.filters import has_values
from aerotally.operators.multisets import count_copies
from aerotally.schema import ROUTE
from aerotally.workspace import materialize

# Residual, in minutes, at which the loss switches from quadratic to linear.
_HUBER_DELTA_MINUTES = 15.0
_IRLS_ITERATIONS = 4

# Shrink each route's offset towards zero with a prior worth this many average flights.
_PRIOR_FLIGHTS = 15


def fit_arrival_model(flights: DataFrame) -> DataFrame:
    """Fit the model and return an ``intercept`` and ``slope`` per route, plus a null-route row.

    The null-route row is the fallback for routes with no history.
    """
    arrived = flights.filter(has_values("dep_delay", "arr_delay"))
    samples = arrived.selectExpr(*ROUTE, "dep_delay AS x", "arr_delay - dep_delay AS y")
    samples = materialize(count_copies(samples))
    intercept = slope = 0.0
    for _ in range(_IRLS_ITERATIONS):
        intercept, slope = _fit_weighted_line(
            samples, _huber_weight(_residual(intercept, slope))
        )

    residual = _residual(intercept, slope)
    weight = _huber_weight(residual)
    offset = F.sum(weight * residual) / (F.sum(weight) + _PRIOR_FLIGHTS)
    routes = (
        samples.filter(has_values(*ROUTE))
        .groupBy(*ROUTE)
        .agg((intercept + offset).alias("intercept"))
    )
    fallback = flights.sparkSession.range(0, 1, 1, 1).select(
        lit(intercept).alias("intercept")
    )
    return routes.unionByName(fallback, allowMissingColumns=True).withColumn(
        "slope", lit(slope)
    )


def predict_arrival(model: DataFrame, flights: DataFrame) -> DataFrame:
    """Return departed flights with ``predicted_arr_delay`` added. Supports streaming flights."""
    fallback = model.filter(~has_values(*ROUTE)).first()
    routes = broadcast_if_small(model.filter(has_values(*ROUTE)).drop("slope"))
    dep_delay = col("dep_delay")
    en_route_delay = (
        coalesce("intercept", lit(fallback.intercept)) + fallback.slope * dep_delay
    )
    return (
        flights.filter(has_values("dep_delay"))
        .join(routes, list(ROUTE), "left")
        .select(
            *flights.columns, (dep_delay + en_route_delay).alias("predicted_arr_delay")
        )
    )


def _residual(intercept: float, slope: float) -> Column:
    return col("y") - intercept - slope * col("x")


def _huber_weight(residual: Column) -> Column:
    """Return the IRLS weight for the Huber loss, scaled by the row's flight count."""
    return (
        col("copies")
        * _HUBER_DELTA_MINUTES
        / greatest(F.abs(residual), lit(_HUBER_DELTA_MINUTES))
    )


def _fit_weighted_line(samples: DataFrame, weight: Column) -> tuple[float, float]:
    x, y = col("x"), col("y")
    terms = {"n": lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
    sums = samples.agg(
        *(F.sum(weight * term).alias(name) for name, term in terms.items())
    ).first()
    if not sums.n:
        return 0.0, 0.0
    # Adding 1 avoids division by zero when all departure delays are equal.
    slope = (sums.xy - sums.x * sums.y / sums.n) / (sums.xx - sums.x**2 / sums.n + 1)
    return (sums.y - slope * sums.x) / sums.n, slope
