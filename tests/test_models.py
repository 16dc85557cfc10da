"""Tests comparing fitted models with brute-force NumPy fits and with baselines on held-out data."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlake.models import effects
from eventlake.plans.fleet import training
from eventlake.plans.images import evaluation
from eventlake.sources.snapshots import SnapshotTable
from tests.builders import (
    add_model,
    make_class_image,
    make_message,
    make_stored_object,
    values,
)
from tests.compare import run_reference_sql, run_sql


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def image_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_readings(data_dir: str, *required_columns: str) -> pd.DataFrame:
    readings_pdf = (
        run_reference_sql(data_dir, "enriched_readings")
        .to_pandas()
        .dropna(subset=list(required_columns))
    )
    return readings_pdf.astype({"fuel_efficiency": float, "tire_pressure": float})


def read_report(spark, output_dir: str):
    return SnapshotTable(spark, f"{output_dir}/report").read().first()


def assert_least_squares_effects(spark, data_dir: str) -> None:
    group_keys = ["car_id", "weather_condition"]
    stats_pdf = (
        load_readings(data_dir, *group_keys, "fuel_efficiency")
        .groupby(group_keys)
        .fuel_efficiency.agg(["size", "mean"])
    )
    design_matrix = pd.get_dummies(stats_pdf.index.to_frame().astype(str)).to_numpy(
        float
    )
    sqrt_weights = np.sqrt(stats_pdf["size"].to_numpy())
    expected = (
        design_matrix
        @ np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None], stats_pdf["mean"] * sqrt_weights
        )[0]
    )
    fitted_pdf = (
        training.car_weather_effects(spark, data_dir).toPandas().sort_values(group_keys)
    )
    assert fitted_pdf.fitted_fuel.to_numpy() == pytest.approx(expected, abs=1e-8)
    assert (
        fitted_pdf.car_effect + fitted_pdf.weather_effect
    ).to_numpy() == pytest.approx(expected, abs=1e-8)
    assert fitted_pdf.groupby("car_id").car_effect.nunique().max() == 1
    assert fitted_pdf.groupby("weather_condition").weather_effect.nunique().max() == 1


def test_car_and_weather_effects(spark, data_dir):
    assert_least_squares_effects(spark, data_dir)


def test_effects_handle_chained_and_disconnected_conditions(spark, tables):
    pairs = [
        (car_id, f"sky {car_id + offset}")
        for car_id in range(12)
        for offset in (0, 1, 1)
    ] + [(50, "apart"), (51, "apart")]
    rows = [
        make_message(i, car=str(car_id), fuel=i * 37 % 90, condition=condition)
        for i, (car_id, condition) in enumerate(pairs)
    ]
    assert_least_squares_effects(spark, tables.add("enriched_messages", rows).path)


def test_effects_scale_to_high_cardinality_conditions(spark):
    row_id = F.col("id")
    condition = F.floor(F.col("id") / 2)
    readings_df = spark.range(240_000).select(
        (row_id % 3).alias("car_id"),
        condition.cast("string").alias("weather_condition"),
        (10.0 * (row_id % 3) + condition % 7).alias("fuel_efficiency"),
    )
    fitted_df = effects.car_weather_effects(readings_df)
    assert (
        fitted_df.where(F.abs(F.col("fitted_fuel") - F.col("fuel_avg")) < 1e-8).count()
        == 240_000
    )
    with pytest.raises(ArithmeticError, match="converged"):
        effects.car_weather_effects(readings_df.limit(50), max_steps=1)


def test_segmentation_converges_and_explains_at_least_half_of_variance(
    spark, large_dir, output_dir
):
    cars_pdf = (
        training.run_segmentation(spark, large_dir, output_dir)
        .toPandas()
        .set_index("car_id")
        .sort_index()
    )
    readings_pdf = load_readings(
        large_dir, "car_id", "tire_pressure", "fuel_efficiency"
    ).eval("low = tire_pressure < 2")
    features = (
        readings_pdf.groupby("car_id")[["tire_pressure", "fuel_efficiency", "low"]]
        .mean()
        .to_numpy()
    )
    assert cars_pdf.drop(columns="segment_no").to_numpy() == pytest.approx(features)

    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    segment_ids = cars_pdf.segment_no.to_numpy()
    centroids = np.array(
        [
            scaled_features[segment_ids == segment_id].mean(axis=0)
            for segment_id in range(4)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segment_ids).mean() >= 0.99
    assert ((scaled_features - centroids[segment_ids]) ** 2).sum() <= (
        scaled_features**2
    ).sum() / 2
    saved_centroids = values(
        SnapshotTable(spark, f"{output_dir}/model").read(), "segment_no", "centre"
    )
    assert np.array([centroid for _, centroid in saved_centroids]) == pytest.approx(
        centroids, abs=0.01
    )


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark, tables):
    rows = [
        make_message(i, car=str(i), fuel=fuel)
        for i, fuel in enumerate([10, 10, 10, 10, 70])
    ]
    tables.add("enriched_messages", rows)
    assert values(
        training.car_behaviour_clusters(spark, tables.path), "segment_no"
    ) == [0, 0, 0, 0, 1]


def test_fuel_model_matches_least_squares_fit_on_training_set(
    spark, data_dir, output_dir
):
    readings_pdf = load_readings(
        data_dir, "weather_condition", "temperature", "tire_pressure", "fuel_efficiency"
    )
    readings_pdf = readings_pdf.sort_values("message_id")
    design_matrix = pd.get_dummies(
        readings_pdf[["weather_condition", "temperature", "tire_pressure"]]
    ).to_numpy(float)
    is_holdout = (readings_pdf.enqueued_at.dt.minute % 5 == 0).to_numpy()
    expected = (
        design_matrix[is_holdout]
        @ np.linalg.lstsq(
            design_matrix[~is_holdout], readings_pdf.fuel_efficiency[~is_holdout]
        )[0]
    )
    is_known_condition = (
        readings_pdf.weather_condition[is_holdout]
        .isin(readings_pdf.weather_condition[~is_holdout])
        .to_numpy()
    )

    predictions_pdf = (
        training.run_fuel_model_training(spark, data_dir, output_dir)
        .toPandas()
        .sort_values("message_id")
    )
    assert np.isfinite(predictions_pdf.predicted_fuel).all()
    assert predictions_pdf.predicted_fuel[
        is_known_condition
    ].to_numpy() == pytest.approx(expected[is_known_condition])
    rmse = np.sqrt(
        np.mean((predictions_pdf.predicted_fuel - predictions_pdf.fuel_efficiency) ** 2)
    )
    assert read_report(spark, output_dir).root_mean_squared_error == pytest.approx(rmse)


def test_fuel_model_handles_constant_features_and_unseen_condition(spark, tables):
    rows = [
        (60, 10, "rain"),
        (61, 30, "rain"),
        (62, 50, "snow"),
        (0, 99, "rain"),
        (1, 99, "fog"),
    ]
    readings = [
        make_message(second, second, fuel=fuel, condition=condition, temperature=3)
        for second, fuel, condition in rows
    ]
    predictions_df = training.fuel_efficiency_model(
        spark, tables.add("enriched_messages", readings).path
    )
    assert values(predictions_df, "message_id", "predicted_fuel") == [(0, 20), (1, 30)]


def test_forecast_outperforms_baseline_on_holdout_trips(spark, large_dir, output_dir):
    trips_pdf = run_reference_sql(large_dir, "car_trips").to_pandas()
    trips_pdf = trips_pdf.sort_values(["car_id", "trip_no"]).eval(
        "alarmed = alarms > 0"
    )
    trips_pdf["before"] = trips_pdf.groupby("car_id").alarmed.shift()
    trips_pdf["is_last"] = ~trips_pdf.car_id.duplicated(keep="last")
    train_pdf = trips_pdf.query("trip_no > 1 and not is_last")
    holdout_pdf = trips_pdf.query("trip_no > 1 and is_last")
    baseline_brier_score = np.mean(
        (
            holdout_pdf.before.map(train_pdf.groupby("before").alarmed.mean())
            - holdout_pdf.alarmed
        )
        ** 2
    )

    predictions_pdf = (
        training.run_forecast_training(spark, large_dir, output_dir)
        .toPandas()
        .sort_values("car_id")
    )
    last_trips_pdf = holdout_pdf[["car_id", "trip_no", "alarmed"]]
    assert (
        predictions_pdf.drop(columns="probability").values.tolist()
        == last_trips_pdf.values.tolist()
    )
    brier_score = np.mean((predictions_pdf.probability - predictions_pdf.alarmed) ** 2)
    assert (
        predictions_pdf.probability.between(0, 1).all()
        and brier_score < baseline_brier_score
    )
    assert tuple(read_report(spark, output_dir)) == pytest.approx(
        (len(holdout_pdf), brier_score, baseline_brier_score)
    )


def test_holdout_trip_does_not_leak_into_its_own_forecast(spark, tables):
    pressures_by_car = {"flat": [1, 2.5, 1], "sound": [1, 2.5, 3]}
    rows = [
        (car_id, 1000 * i, pressure)
        for car_id, pressures in pressures_by_car.items()
        for i, pressure in enumerate(pressures)
    ]
    readings = [
        make_message(i, second, car_id, pressure)
        for i, (car_id, second, pressure) in enumerate(rows)
    ]
    tables.add("fleet_messages", readings)
    low_pressure_row, normal_row = values(
        training.low_pressure_forecast(spark, tables.path),
        "car_id",
        "alarmed",
        "probability",
    )
    assert (low_pressure_row[1], normal_row[1]) == (True, False) and low_pressure_row[
        2
    ] == normal_row[2]


def load_labelled_images(data_dir: str) -> pd.DataFrame:
    objects_pdf = run_sql(
        data_dir, "FROM stored_objects WHERE reviewed_uid IS NOT NULL"
    ).to_pandas()
    return objects_pdf.merge(
        run_reference_sql(data_dir, "image_features").to_pandas()
    ).sort_values("url")


def test_classifier_accuracy_is_comparable_to_nearest_centroid_baseline(
    spark, image_dir, output_dir
):
    images_pdf = load_labelled_images(image_dir)
    is_holdout = images_pdf.content.map(
        lambda content: hashlib.sha256(content).hexdigest()[0] in "0123"
    )
    train_pdf = images_pdf[~is_holdout]
    holdout_pdf = images_pdf[is_holdout]
    centroids = train_pdf.groupby("reviewed_uid").features.apply(
        lambda vectors: np.stack(vectors).mean(axis=0)
    )
    squared_distances = (
        (np.stack(holdout_pdf.features)[:, None] - np.stack(centroids)) ** 2
    ).sum(axis=2)
    baseline_accuracy = np.mean(
        centroids.index[squared_distances.argmin(axis=1)] == holdout_pdf.reviewed_uid
    )

    predictions_pdf = evaluation.run_classifier_training(
        spark, image_dir, output_dir
    ).toPandas()
    assert sorted(predictions_pdf.url) == list(holdout_pdf.url)
    assert (
        predictions_pdf.predicted_uid.isin(train_pdf.reviewed_uid).all()
        and predictions_pdf.confidence.between(0, 1).all()
    )
    accuracy = np.mean(predictions_pdf.predicted_uid == predictions_pdf.reviewed_uid)
    assert accuracy >= baseline_accuracy - 0.1
    assert read_report(spark, output_dir).accuracy == pytest.approx(accuracy)


def test_temperature_scaling_loss_is_no_worse_than_grid_search(spark, image_dir):
    class_id_by_uid = (
        run_reference_sql(image_dir, "label_lookup_build")
        .to_pandas()
        .groupby("uid")
        .class_id.min()
    )
    true_labels = (
        load_labelled_images(image_dir)
        .set_index("url")
        .reviewed_uid.map(class_id_by_uid)
        .dropna()
        .astype(int)
    )
    logits = (
        run_reference_sql(image_dir, "image_scores")
        .to_pandas()
        .pivot(index="url", columns="class_id", values="logit")
    )
    logits = logits.loc[true_labels.index].to_numpy()

    def compute_log_loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp.reduce(logits / temperature, axis=1)
            - logits[range(len(true_labels)), true_labels] / temperature
        )

    (fit,) = evaluation.score_calibration(spark, image_dir).collect()
    assert (fit.images, fit.loss_before, fit.loss_after) == pytest.approx(
        (len(true_labels), compute_log_loss(1), compute_log_loss(fit.divisor))
    )
    candidate_temperatures = [
        *np.geomspace(0.05, 20, 200),
        fit.divisor * (1 - 1e-6),
        fit.divisor * (1 + 1e-6),
    ]
    assert compute_log_loss(fit.divisor) <= min(
        map(compute_log_loss, candidate_temperatures)
    )


@pytest.mark.parametrize(("uid", "divisor"), [("n1", 0.05), ("n2", 20), ("n99", None)])
def test_temperature_scaling_with_all_correct_all_wrong_or_no_evaluable_predictions(
    spark, tables, uid, divisor
):
    add_model(tables).add(
        "stored_objects", [make_stored_object("a", make_class_image(1), uid=uid)]
    )
    assert evaluation.score_calibration(
        spark, tables.path
    ).first().divisor == pytest.approx(divisor)
