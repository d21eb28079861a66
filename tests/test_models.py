"""Validate models against their defining equations, simple baselines and held-out data."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, isnull, lit, when

from stationflow import schemas
from stationflow.functions.limits import MeasureLimits
from stationflow.models.anomalies import score_readings
from stationflow.models.day_ahead import LEAD_TIME, farm_history, forecast_days_ahead
from stationflow.models.regimes import with_regime
from stationflow.models.turbine_power import backtest_power
from stationflow.models.weibull import fit_weibull
from stationflow.models.wind_forecast import backtest_wind
from stationflow.operators.energy import compute_farm_hourly_production
from stationflow.plans.energy.queries import (
    farm_day_ahead_forecast,
    turbine_power_model,
)
from stationflow.plans.quality.queries import sensor_anomaly_scores
from stationflow.plans.weather.queries import (
    weather_regimes,
    weibull_wind_fit,
    wind_speed_forecast,
)
from stationflow.schemas import GUST, TEMPERATURE, WIND
from stationflow.sources.inputs import InputTables
from stationflow.spans import utc
from tests.builders import column, make_dataframe, make_reading, make_station
from tests.comparison import assert_same_rows, run_named_sql_as_dict, run_named_sql

CUTOFF = utc("2025-02-19")
CONDITIONS = ["wind", "pressure", "temperature"]


def rmse(errors) -> float:
    return math.sqrt((errors**2).mean())


def halve_column_from(df, time_col, start, value_col):
    """Halve ``value_col`` in rows where ``time_col`` is at or after ``start``."""
    return df.withColumn(
        value_col, col(value_col) * when(col(time_col) >= start, 0.5).otherwise(1)
    )


def assert_maximum_likelihood(fit, speeds):
    normalized = np.array(speeds) / max(speeds)
    k = fit.weibull_shape
    powers, logs = normalized**k, np.log(normalized)
    assert fit.n_values == len(speeds)
    assert powers @ logs / powers.sum() - logs.mean() == pytest.approx(1 / k, rel=1e-7)
    assert fit.weibull_scale == pytest.approx(
        max(speeds) * powers.mean() ** (1 / k), rel=1e-7
    )


def test_weibull_fits_solve_the_likelihood_equation(spark, data_dir):
    speeds = run_named_sql_as_dict("weibull_samples", data_dir)
    fits = weibull_wind_fit(spark, data_dir).collect()
    assert sorted(fit.location_id for fit in fits) == sorted(speeds)
    for fit in fits:
        assert_maximum_likelihood(fit, speeds[fit.location_id])


def test_weibull_fit_handles_extreme_samples(spark):
    rng = np.random.default_rng(0)
    samples = [
        rng.weibull(0.2, 30_000).tolist(),
        [5.0] * 999 + [4.999],
        [0.1] * 999 + [60.0],
    ]
    rows = [
        {"location_id": n, WIND: speed}
        for n, speeds in enumerate(samples)
        for speed in speeds
    ]
    fits = fit_weibull(
        make_dataframe(spark, schemas.READINGS, rows), MeasureLimits()
    ).collect()
    assert len(fits) == len(samples)
    for fit in fits:
        assert_maximum_likelihood(fit, samples[fit.location_id])


def test_regime_clusters_are_compact_and_independent_of_partitioning(spark, sample_dir):
    regimes_df = weather_regimes(spark, sample_dir)
    assert_same_rows(
        regimes_df.drop("regime"), run_named_sql("hourly_conditions", sample_dir)
    )

    regimes_pdf = regimes_df.toArrow().to_pandas()
    features = regimes_pdf[CONDITIONS].to_numpy()
    labels = regimes_pdf["regime"].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array([scaled[labels == label].mean(axis=0) for label in range(6)])
    assigned_distance = np.linalg.norm(scaled - centroids[labels], axis=1)
    nearest_distance = np.linalg.norm(scaled[:, None] - centroids, axis=2).min(axis=1)
    assert (assigned_distance - nearest_distance).max() <= 0.05
    assert (assigned_distance**2).sum() <= (scaled**2).sum() / 2
    assert_same_rows(
        with_regime(regimes_df.drop("regime").repartition(5), CONDITIONS), regimes_df
    )


@pytest.mark.parametrize(
    ("winds", "n_groups"),
    [([1, 1.001, 1.002, 1.003, 1.004, 50], 6), ([1, 1, 2], 2), ([], 0)],
)
def test_regime_count_is_capped_by_distinct_row_count(spark, winds, n_groups):
    df = make_dataframe(
        spark, schemas.READINGS, [{WIND: wind, GUST: 0.1} for wind in winds]
    )
    assert with_regime(df, [WIND, GUST]).select("regime").distinct().count() == n_groups


def test_turbine_model_beats_the_binned_mean_on_held_out_days(spark, sample_dir):
    sort_keys = ["turbine_id", "measured_at", "power_kw"]
    examples = (
        run_named_sql("turbine_examples", sample_dir).to_pandas().sort_values(sort_keys)
    )
    training = examples[examples.measured_at < CUTOFF]
    held_out = examples[examples.measured_at >= CUTOFF]
    baseline = held_out.bin.map(training.groupby("bin").load.mean()).fillna(
        training.load.mean()
    )

    actual = (
        turbine_power_model(spark, sample_dir).orderBy(sort_keys).toArrow().to_pandas()
    )
    assert (
        actual[sort_keys].to_numpy().tolist() == held_out[sort_keys].to_numpy().tolist()
    )
    predicted = actual.predicted_kw.to_numpy() / held_out.rated_kw
    assert predicted.between(0, 1).all()
    assert (predicted - held_out.load).abs().mean() < (
        baseline - held_out.load
    ).abs().mean()


def test_turbine_predictions_ignore_held_out_power(spark, awkward_dir):
    inputs = InputTables(spark, awkward_dir)

    def predict_power(output):
        tables = output, inputs.turbines(), inputs.readings(), inputs.limits()
        return backtest_power(*tables, CUTOFF).drop("power_kw").toArrow()

    output = inputs.turbine_output()
    expected = predict_power(output)
    assert expected.num_rows > 0 and np.isfinite(expected["predicted_kw"]).all()
    perturbed_df = halve_column_from(
        output, "measured_at", CUTOFF, "power_kw"
    ).repartition(5)
    assert_same_rows(predict_power(perturbed_df), expected)
    assert predict_power(output.where(col("measured_at") >= CUTOFF)).num_rows == 0


def test_wind_forecast_beats_persistence(spark, data_dir):
    expected_hours = run_named_sql("held_out_wind_hours", data_dir)
    forecasts = wind_speed_forecast(spark, data_dir).toArrow()
    assert_same_rows(forecasts.drop_columns("predicted_wind"), expected_hours)
    pdf = forecasts.to_pandas()
    assert pdf.predicted_wind.between(0, 100).all()
    actual = pdf.actual_wind
    assert rmse(pdf.predicted_wind - actual) < rmse(pdf.previous_wind - actual)


def test_wind_forecast_has_no_lookahead_leakage(spark, awkward_dir):
    inputs = InputTables(spark, awkward_dir)
    hour = utc("2025-02-19T05:00")

    def forecast_wind(readings):
        forecasts = backtest_wind(readings, MeasureLimits(), CUTOFF)
        return forecasts.where(col("hour_bucket") <= hour).drop("actual_wind")

    perturbed_df = halve_column_from(inputs.readings(), "observed_at", hour, WIND)
    assert_same_rows(forecast_wind(perturbed_df), forecast_wind(inputs.readings()))


def test_day_ahead_forecast_beats_persistence(spark, sample_dir):
    pdf = farm_day_ahead_forecast(spark, sample_dir).toArrow().to_pandas()
    assert (pdf.groupby(["farm_id", "issued_at"]).hour_bucket.nunique() == 24).all()
    assert (pdf.hour_bucket.dt.floor("D") - pdf.issued_at == LEAD_TIME).all()
    assert pdf.forecast_kwh.between(0, pdf.capacity_kw).all()
    assert pdf.actual_kwh.isna().any()
    assert rmse(pdf.forecast_kwh - pdf.actual_kwh) < rmse(
        pdf.persistence_kwh - pdf.actual_kwh
    )


def test_forecast_includes_unrated_turbines_and_non_reporting_farms(spark, sample_dir):
    inputs = InputTables(spark, sample_dir)
    join_keys = ["farm_id", "hour_bucket"]
    rating = expr("if(farm_id % 2 = 0, NULL, rated_kw)")
    turbines = inputs.turbines().withColumn("rated_kw", rating)
    non_reporting_df = turbines.where("farm_id % 3 = 0").select(
        "turbine_id", lit(True).alias("silent")
    )
    output = inputs.turbine_output().join(non_reporting_df, "turbine_id", "left")
    output = output.where(isnull("silent") | (col("measured_at") < CUTOFF - LEAD_TIME))
    tables = output, turbines, inputs.readings(), inputs.limits()
    forecasts = forecast_days_ahead(farm_history(*tables), CUTOFF).toArrow().to_pandas()
    production = compute_farm_hourly_production(*tables).toArrow().to_pandas()

    first_output = production.groupby("farm_id").hour_bucket.min()
    for issued_at, forecast_run in forecasts.groupby("issued_at"):
        expected = dict.fromkeys(first_output.index[first_output < issued_at], 24)
        assert forecast_run.groupby("farm_id").size().to_dict() == expected
    assert np.isfinite(forecasts.forecast_kwh).all()
    joined = forecasts.merge(production, how="left", on=join_keys)
    np.testing.assert_allclose(joined.actual_kwh, joined.energy_kwh)


def test_day_ahead_forecast_ignores_data_after_issue_time(spark, sample_dir):
    inputs = InputTables(spark, sample_dir)
    issued_at = CUTOFF - LEAD_TIME

    def forecast_first_day(output, readings):
        history = farm_history(output, inputs.turbines(), readings, inputs.limits())
        forecasts = forecast_days_ahead(history, CUTOFF)
        return forecasts.where(col("issued_at") == issued_at).drop("actual_kwh")

    output = inputs.turbine_output()
    readings = inputs.readings()
    perturbed_forecast = forecast_first_day(
        halve_column_from(output, "measured_at", issued_at, "power_kw"),
        halve_column_from(readings, "observed_at", issued_at, WIND),
    )
    assert_same_rows(perturbed_forecast, forecast_first_day(output, readings))


def test_anomaly_scores_detect_injected_faults(spark):
    rng = np.random.default_rng(0)
    n_stations = 30
    n_slots = 144
    wave = np.sin(np.arange(n_slots) / 20)
    wind = 8 + 2 * wave + rng.normal(0, 0.8, (n_stations, n_slots))
    temperature = 5 + 3 * wave + rng.normal(0, 0.15, (n_stations, n_slots))
    # Inject faults that pass fixed range checks: a spike, a bias, two stuck sensors, a low gust.
    temperature[0, 50] += 3
    temperature[1] += 4
    wind[2, 55:95] = 8.0
    temperature[4, 18:42] = temperature[4, 18]
    gust = 1.5 * wind
    gust[3, 70] = 0.5
    faulty = np.zeros(wind.shape, bool)
    faulty[0, 50] = faulty[1] = faulty[2, 60:90] = faulty[3, 70] = faulty[4, 18:42] = (
        True
    )

    rows = [
        make_reading(
            10 * t,
            s,
            **{WIND: wind[s, t], GUST: gust[s, t], TEMPERATURE: temperature[s, t]},
        )
        for s, t in np.ndindex(wind.shape)
    ]
    stations = [make_station(s, 5 + s / 100, 52.0) for s in range(n_stations)]
    scores = score_readings(
        make_dataframe(spark, schemas.READINGS, rows),
        make_dataframe(spark, schemas.LOCATIONS, stations),
    )
    flagged = np.reshape(column(scores, "is_anomaly", *schemas.READING_KEY), wind.shape)
    assert flagged[faulty].all()
    assert flagged[~faulty].mean() < 0.005


def test_every_reading_gets_one_finite_anomaly_score(spark, awkward_dir):
    scores = sensor_anomaly_scores(spark, awkward_dir).toArrow()
    keys = InputTables(spark, awkward_dir).readings().select(schemas.READING_KEY)
    assert_same_rows(scores.select(schemas.READING_KEY), keys)
    assert np.isfinite(scores["anomaly_score"]).all()
