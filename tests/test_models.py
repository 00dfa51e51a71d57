"""Tests for model accuracy on held-out flights and for data leakage from those flights."""

import datetime as dt
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when, year

from aerotally.models.arrival_delay import fit_arrival_model, predict_arrival
from aerotally.models.effects import carrier_airport_effects
from aerotally.models.forecast import forecast_airport_delay, forecast_delays
from aerotally.models.late_arrival import predict_late_arrival, train_and_score
from aerotally.models.quality import evaluate_classifier
from aerotally.models.route_clusters import (
    assign_clusters,
    cluster_routes,
    build_route_features,
)
from aerotally.sources.dataset import read_flights
from aerotally.streaming.scoring import (
    stream_online_delay_model,
    stream_predict_arrival_delay,
)
from tests.support import (
    FLIGHT_LINES,
    assert_same_rows,
    create_flights_df,
    create_df,
    rows,
    run_sql,
)


@pytest.fixture(params=["sample_data", "large_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_auc_gives_half_credit_to_tied_probabilities(spark):
    data = [
        (True, 0.8, 3),
        (True, 0.5, 3),
        (False, 0.5, 3),
        (False, 0.2, 1),
        (False, 0.2, 2),
    ]
    scored = create_df(spark, data, "late boolean, probability double, copies bigint")
    metrics = evaluate_classifier(scored)
    assert rows(metrics) == [
        pytest.approx((12, 0.5, 0.5, -np.log(0.8 * 0.5) / 2, 3.5 / 4))
    ]


def test_late_arrival_model_auc_and_calibration(spark, any_data, caplog):
    caplog.set_level("INFO", "aerotally")
    scored = as_pandas(predict_late_arrival(spark, any_data))
    n_pos = scored.late.sum()
    n_neg = (~scored.late).sum()
    auc = (scored.probability.rank()[scored.late].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert len(scored) > 5000
    assert auc > 0.6
    assert scored.probability.mean() == pytest.approx(scored.late.mean(), abs=0.05)
    assert float(re.search(r"'auc': ([\d.]+)", caplog.text)[1]) == pytest.approx(
        auc, abs=1e-9
    )


def test_late_arrival_model_does_not_leak_holdout_delays(spark, messy_data, tmp_path):
    flights = read_flights(spark, messy_data)
    shift = when(year("dep_date") >= 2009, 99).otherwise(0)
    perturbed = flights.withColumns(
        {c: col(c) + shift for c in ("dep_delay", "arr_delay")}
    )
    scored = train_and_score(flights, str(tmp_path / "a")).drop("late")
    assert scored.where("probability BETWEEN 0 AND 1").count() == scored.count() > 0
    assert_same_rows(
        train_and_score(perturbed, str(tmp_path / "b")).drop("late"), scored
    )


def test_arrival_predictions_beat_departure_delay_baseline(spark, any_data):
    predicted = as_pandas(stream_predict_arrival_delay(spark, any_data))
    assert np.isfinite(predicted.predicted_arr_delay).all()
    errors = (
        predicted[["predicted_arr_delay", "dep_delay"]]
        .sub(predicted.arr_delay, axis=0)
        .abs()
    )
    assert errors.predicted_arr_delay.mean() < 0.98 * errors.dep_delay.mean()


def test_online_model_auc_improves_above_chance(spark, sample_data):
    monthly_metrics = as_pandas(
        stream_online_delay_model(spark, sample_data)
    ).sort_values("month")
    assert monthly_metrics.auc.iloc[0] == 0.5
    assert monthly_metrics.auc.iloc[-12:].mean() > 0.58


def test_forecast_beats_historical_airport_mean_baseline(spark, large_data):
    daily = as_pandas(forecast_airport_delay(spark, large_data))
    history_sql = (
        "SELECT * FROM flights WHERE year(dep_date) < 2009 AND isfinite(dep_delay)"
    )
    history = run_sql(large_data, history_sql).to_pandas().dropna(subset="origin")
    baseline = daily.airport.map(history.groupby("origin").dep_delay.mean())

    def weighted_squared_error(forecast):
        return (daily.flights * (daily.mean_dep_delay - forecast) ** 2).sum(
            skipna=False
        )

    baseline = baseline.fillna(history.dep_delay.mean())
    assert weighted_squared_error(daily.forecast) < 0.99 * weighted_squared_error(
        baseline
    )


def test_forecast_does_not_leak_same_day_or_future_data(spark, messy_data):
    day = dt.date(2009, 1, 2)
    flights = read_flights(spark, messy_data)
    extra = flights.where(col("dep_date") >= day).withColumn(
        "dep_delay", col("dep_delay") + 99
    )
    before, after = (
        forecast_delays(source)
        .where(col("dep_date") <= day)
        .drop("flights", "mean_dep_delay")
        for source in (flights, flights.union(extra))
    )
    assert before.where("abs(forecast) < 1e6").count() == before.count() > 0
    assert_same_rows(after, before)


def test_forecast_without_any_history_is_zero(spark):
    forecast = forecast_delays(create_flights_df(spark, FLIGHT_LINES[-1:]))
    assert rows(forecast) == [("DFW", dt.date(2009, 1, 1), 1, 2.0, 0.0)]


def test_auc_distinguishes_close_probabilities(spark):
    data = [(True, 0.500002, 1), (False, 0.500001, 1)]
    scored = create_df(spark, data, "late boolean, probability double, copies bigint")
    assert evaluate_classifier(scored).first().auc == 1


def create_repeated_flights_df(spark, counts: dict[str, int]):
    return create_flights_df(
        spark, [line for line, count in counts.items() for _ in range(count)]
    )


def test_late_arrival_model_weights_rows_by_duplicate_count(spark, tmp_path):
    make_line = "4,{},XD,10,QXH,DQM,0700,0.00,0800,{}".format
    history = {make_line("2008-02-28", 70): 9000, make_line("2008-02-28", 0): 1000}
    flights = create_repeated_flights_df(
        spark, history | {make_line("2009-02-26", 0): 1}
    )
    scored = train_and_score(flights, str(tmp_path / "model"))
    assert scored.first().probability == pytest.approx(0.9, abs=0.001)


def test_arrival_model_weights_rows_by_duplicate_count(spark):
    make_line = "4,2008-02-28,XD,10,QXH,{},0700,0.00,0800,{}".format
    model = fit_arrival_model(
        create_repeated_flights_df(
            spark, {make_line("AAA", 10): 9000, make_line("BBB", 0): 1000}
        )
    )
    predicted = predict_arrival(model, create_flights_df(spark, [make_line("CCC", 0)]))
    assert predicted.first().predicted_arr_delay == pytest.approx(9)


def test_arrival_model_predicts_long_delays(spark):
    make_line = "4,2008-02-28,XD,10,QXH,DQM,0700,{},0800,{}".format
    flights = create_flights_df(spark, [make_line(10 * n, 9 * n) for n in range(150)])
    predicted = predict_arrival(
        fit_arrival_model(flights), flights.where("dep_delay = 1400")
    )
    assert predicted.first().predicted_arr_delay == pytest.approx(1260, abs=0.1)


def test_forecast_uses_full_history_including_duplicates(spark):
    make_line = "4,{},XD,10,{},DQM,0700,{},0800,0.00".format
    history = {
        make_line("2007-01-01", "AAA", 10): 9000,
        make_line("2007-01-01", "BBB", 0): 1000,
    }
    flights = create_repeated_flights_df(
        spark, history | {make_line("2009-01-02", "NEW", 0): 1}
    )
    forecast = forecast_delays(flights, first_scored_year=2007).where("airport = 'NEW'")
    assert forecast.first().forecast == pytest.approx(9)


def test_route_clusters_are_compact_and_converged(spark, sample_data):
    routes = as_pandas(cluster_routes(spark, sample_data))
    features = routes[["late_share", "morning_share"]].assign(
        size=np.log(routes.flights)
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(routes.cluster).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert np.mean(distances.argmin(axis=1) == routes.cluster) >= 0.95
    assert (
        distances[routes.index, routes.cluster].sum() <= 0.4 * (scaled**2).sum().sum()
    )


def test_fewer_routes_than_clusters(spark):
    one_route = build_route_features(create_flights_df(spark, FLIGHT_LINES[:1]))
    assert assign_clusters(one_route).first().cluster == 0
    five_routes = build_route_features(create_flights_df(spark, FLIGHT_LINES))
    assert assign_clusters(five_routes).select("cluster").distinct().count() == 5


@pytest.mark.parametrize("dataset", ["messy_data", "sample_data"])
def test_effects_match_ridge_regression_on_individual_flights(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    sql = "SELECT carrier, origin AS airport, dep_delay FROM flights WHERE isfinite(dep_delay)"
    flights = run_sql(data_dir, sql).to_pandas().dropna()
    design = pd.get_dummies(flights[["carrier", "airport"]], dtype=float)
    x = design.to_numpy()
    y = flights.dep_delay - flights.dep_delay.mean()
    expected_effects = np.linalg.solve(x.T @ x + 10 * np.eye(x.shape[1]), x.T @ y)

    effects = rows(carrier_airport_effects(spark, data_dir))
    actual = {f"{kind}_{code}": rest for kind, code, *rest in effects}
    assert sorted(actual) == sorted(design.columns)
    for term, effect in zip(design.columns, expected_effects, strict=True):
        delays = flights.dep_delay[design[term] == 1]
        assert actual[term] == pytest.approx(
            [len(delays), delays.mean(), effect], abs=1e-6
        )
