"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import numpy as np
import pytest

from eventlake.catalog import QUERIES
from tests.compare import run_reference_sql


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def assert_near_rank(estimate: float, values, quantile: float) -> None:
    min_rank = np.sum(values < estimate) + 1
    max_rank = np.sum(values <= estimate)
    tolerance = 0.005 * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_active_cars(spark, data_dir):
    readings_pdf = (
        run_reference_sql(data_dir, "telemetry_readings")
        .to_pandas()
        .query("car_id != ''")
    )
    readings_by_period = {("all", None): readings_pdf}
    for grain, freq in (("hour", "h"), ("day", "D")):
        period_starts = readings_pdf.enqueued_at.dt.tz_localize("UTC").dt.floor(freq)
        readings_by_period |= {
            (grain, start): group
            for start, group in readings_pdf.groupby(period_starts)
        }
    estimates = QUERIES["active_cars_approx"](spark, data_dir).toArrow().to_pylist()
    assert len(estimates) == len(readings_by_period)
    for row in estimates:
        group = readings_by_period[row["grain"], row["period_start"]]
        assert_near_count(row["active_cars"], group.car_id.nunique())
        assert_near_count(
            row["alarmed_cars"], group.query("tire_pressure < 2").car_id.nunique()
        )


def test_fuel_quantiles(spark, data_dir):
    readings_pdf = run_reference_sql(data_dir, "enriched_readings").to_pandas()
    metrics_pdf = readings_pdf.melt(
        "weather_condition", ["fuel_efficiency", "tire_pressure"], "metric"
    ).dropna()
    groups = dict(iter(metrics_pdf.groupby(["weather_condition", "metric"])["value"]))
    estimates = QUERIES["fuel_quantiles_approx"](spark, data_dir).collect()
    assert len(estimates) == 7 * len(groups)
    for row in estimates:
        metric_values = groups[row.weather_condition, row.metric].to_numpy(float)
        assert row.readings == len(metric_values)
        assert_near_rank(row.estimate, metric_values, row.pct / 100)


def test_frequent_alarm_cars(spark, data_dir):
    exact_counts = (
        run_reference_sql(data_dir, "car_readings")
        .to_pandas()
        .query("tire_pressure < 2")
        .car_id.value_counts()
    )
    result_pdf = (
        QUERIES["frequent_alarm_cars_approx"](spark, data_dir)
        .toPandas()
        .set_index("car_id")
    )
    alarm_shares = exact_counts / exact_counts.sum()
    assert (
        set(alarm_shares[alarm_shares >= 0.002].index)
        <= set(result_pdf.index)
        <= set(alarm_shares[alarm_shares >= 0.001].index)
    )
    assert (result_pdf.alarms == exact_counts[result_pdf.index]).all() and (
        result_pdf.total_alarms == exact_counts.sum()
    ).all()


def test_bucket_profile(spark, data_dir):
    uploads_by_bucket = dict(
        iter(
            run_reference_sql(data_dir, "complete_records")
            .to_pandas()
            .query("is_creation")
            .groupby("bucket")
        )
    )
    profiles = QUERIES["bucket_profile_approx"](spark, data_dir).collect()
    assert len(profiles) == len(uploads_by_bucket)
    for row in profiles:
        uploads_pdf = uploads_by_bucket[row.bucket]
        assert row.uploads == len(uploads_pdf)
        assert_near_count(row.distinct_keys, uploads_pdf.object_key.nunique())
        assert_near_rank(row.median_bytes, uploads_pdf.size_bytes, 0.5)
        assert_near_rank(row.p99_bytes, uploads_pdf.size_bytes, 0.99)
