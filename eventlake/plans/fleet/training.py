"""Fleet model training. Each job saves its ``model``, predicts with the saved model and writes a ``report``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.time import MINUTE
from eventlake.models import effects, forecast, fuel, segments
from eventlake.operators.fleet.cars import car_trips
from eventlake.plans.fleet.car_reports import load_pressure_readings
from eventlake.plans.fleet.fuel_reports import load_enriched_readings
from eventlake.session import materialize, new_work_dir
from eventlake.sources.snapshots import SnapshotTable


def car_weather_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each car's fuel efficiency by least squares, controlling for weather."""
    return effects.car_weather_effects(load_enriched_readings(spark, data_dir))


def run_segmentation(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Fit and save the feature scaling and centroids for four segments, and return each car's profile and segment."""
    profiles = materialize(
        segments.build_car_profiles(load_enriched_readings(spark, data_dir))
    )
    model = SnapshotTable(spark, f"{output_dir}/model").replace(
        segments.fit_segments(profiles)
    )
    segmented_profiles = segments.assign_segments(profiles, model)
    SnapshotTable(spark, f"{output_dir}/report").replace(
        segmented_profiles.groupBy("segment_no").agg(
            F.count("*").alias("cars"),
            *(F.avg(feature).alias(feature) for feature in segments.PROFILE_FEATURES),
        )
    )
    return segmented_profiles


def car_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cars into four maintenance segments by mean pressure, mean efficiency and alarm rate."""
    return run_segmentation(spark, data_dir, new_work_dir(spark, "car-segments"))


def run_fuel_model_training(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Train the fuel model with every fifth minute held out, and return predictions for the holdout set."""
    model_columns = ["weather_condition", *fuel.PREDICTORS, fuel.TARGET]
    readings = materialize(
        load_enriched_readings(spark, data_dir)
        .select("message_id", "enqueued_time", *model_columns)
        .dropna()
    )
    is_held_out = F.pmod("enqueued_time", F.lit(5 * MINUTE)) < MINUTE
    model = SnapshotTable(spark, f"{output_dir}/model").replace(
        fuel.fit_fuel_model(readings.where(~is_held_out))
    )
    scored = fuel.predict_fuel(
        readings.where(is_held_out).select("message_id", *model_columns), model
    )
    predictions = SnapshotTable(spark, f"{output_dir}/predictions").replace(
        scored.drop(*fuel.PREDICTORS)
    )
    rmse = F.sqrt(F.avg((F.col("predicted_fuel") - F.col(fuel.TARGET)) ** 2))
    report = predictions.agg(
        F.count("*").alias("held_out"), rmse.alias("root_mean_squared_error")
    )
    SnapshotTable(spark, f"{output_dir}/report").replace(report)
    return predictions


def fuel_efficiency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fuel efficiency from weather and pressure for held-out readings, alongside the actual values."""
    return run_fuel_model_training(spark, data_dir, new_work_dir(spark, "fuel-model"))


def run_forecast_training(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Train the alarm model with each car's last trip held out, and return predictions for the holdout set."""
    examples = materialize(
        forecast.build_trip_examples(car_trips(load_pressure_readings(spark, data_dir)))
    )
    alarm_rates = forecast.fit_alarm_rates(examples.where(~F.col("is_last")))
    model = SnapshotTable(spark, f"{output_dir}/model").replace(alarm_rates)
    predictions = forecast.predict_alarms(examples.where("is_last"), model)
    brier_scores = (
        F.avg((F.col(column) - F.col("alarmed").cast("int")) ** 2).alias(
            f"{prefix}_squared_error"
        )
        for column, prefix in (("probability", "mean"), ("baseline", "baseline"))
    )
    SnapshotTable(spark, f"{output_dir}/report").replace(
        predictions.agg(F.count("*").alias("held_out"), *brier_scores)
    )
    return predictions.select("car_id", "trip_no", "alarmed", "probability")


def low_pressure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of an alarm on each car's last trip using only its earlier trips."""
    return run_forecast_training(spark, data_dir, new_work_dir(spark, "alarm-forecast"))
