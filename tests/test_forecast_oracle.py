"""Forecast and station-register jobs against DuckDB's direct per-reading formulas."""

import pytest

from fjallstat.jobs import stations
from tests.oracle import assert_matches_sql, job_sql

FORECAST_JOBS = [
    "forecast_features",
    "kernel_forecast_sum",
    "kernel_forecast_product",
    "kernel_forecast_sum_same_day",
    "kernel_forecast_product_same_day",
    "compare_kernel_forecasts",
    "forecast_at_stations",
    "forecast_backtest",
    "forecast_backtest_over_dates",
]
STATION_JOBS = [
    "station_distances",
    "nearest_stations",
    "station_pairs_within_radius",
    "audit_station_register",
    "audit_reading_stations",
]
SERIES_JOBS = ["temperature_by_register_period", "estimate_missing_days", "station_step_changes"]


@pytest.mark.parametrize("name", SERIES_JOBS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_series_job_matches_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    assert_matches_sql(getattr(stations, name)(spark, data_dir), data_dir, job_sql(name), tol=1e-9)
