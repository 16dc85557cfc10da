"""Evaluation, calibration and retraining of the image model on human-labelled uploads."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.vectors import is_above
from eventlake.models import calibration, image_training
from eventlake.models.image import FunctionModel
from eventlake.operators.images.predictions import (
    TOP_K,
    select_top_k_predictions,
    label_predictions,
)
from eventlake.operators.images.scoring import model_output, score_objects
from eventlake.operators.lookup import Lookup
from eventlake.plans.images.classify_job import load_label_lookup, load_default_model
from eventlake.session import new_work_dir, create_small_dataframe
from eventlake.sources.snapshots import SnapshotTable
from eventlake.sources.tables import read_table

THRESHOLD_PERCENTS = tuple(range(0, 100, 10))


def _load_labelled_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "stored_objects")
        .select("url", "reviewed_uid", "content")
        .dropna()
    )


def _evaluate_images(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    """Return each labelled image's top class, with top-1 (``is_hit``) and top-k (``in_top_k``) correctness flags."""
    scored_df = score_objects(
        _load_labelled_objects(spark, data_dir), load_default_model(spark, data_dir)
    )
    uid_lookup = Lookup(
        load_label_lookup(spark, data_dir).select("class_id", "uid"), ["class_id"]
    )
    labelled_df = label_predictions(
        select_top_k_predictions(scored_df.where("status = 'scored'"), k), uid_lookup, k
    )
    return labelled_df.withColumn("best", F.get("predictions", 0)).select(
        "reviewed_uid",
        "best.*",
        F.col("best.uid").eqNullSafe(F.col("reviewed_uid")).alias("is_hit"),
        F.array_contains("predictions.uid", F.col("reviewed_uid")).alias("in_top_k"),
    )


def confidence_threshold_sweep(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """For each confidence threshold, count the labelled images that would be captioned, and how many correctly."""
    threshold_aggs = []
    for percent in percents:
        is_accepted = is_above(F.col("score"), percent / 100)
        threshold_aggs.append(
            F.struct(
                F.lit(percent).alias("threshold_pct"),
                F.count("*").alias("images"),
                F.count_if(is_accepted).alias("accepted"),
                F.count_if(is_accepted & F.col("is_hit")).alias("correct"),
            )
        )
    sweep_df = (
        _evaluate_images(spark, data_dir, k=1)
        .agg(F.array(*threshold_aggs).alias("totals"))
        .select(F.inline("totals"))
    )
    return sweep_df.withColumn("accuracy", F.try_divide("correct", "accepted"))


def model_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top-1 and top-5 hits, false positives and the most frequent misclassification per true class."""
    confusion_df = (
        _evaluate_images(spark, data_dir, TOP_K)
        .groupBy(
            "reviewed_uid",
            F.when(~F.col("is_hit"), F.col("class_id")).alias("wrong_class"),
            F.when(~F.col("is_hit"), F.col("uid")).alias("wrong_uid"),
        )
        .agg(F.count("*").alias("images"), F.count_if("in_top_k").alias("top5_hits"))
    )
    # Each confusion matrix cell counts towards its true class and, as false positives, its wrongly predicted class.
    exploded_df = confusion_df.select(
        "*", F.posexplode(F.array("reviewed_uid", "wrong_uid")).alias("side", "uid")
    )
    is_true_class = F.col("side") == 0
    is_misclassified = F.col("wrong_class").isNotNull()

    def sum_if(condition: Column, column: str = "images") -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    confusion_sort_key = F.when(
        is_true_class & is_misclassified, F.struct("images", -F.col("wrong_class"))
    )
    class_metrics_df = exploded_df.groupBy(F.col("uid").alias("reviewed_uid")).agg(
        sum_if(is_true_class).alias("images"),
        sum_if(is_true_class & ~is_misclassified).alias("top1_hits"),
        sum_if(is_true_class, "top5_hits").alias("top5_hits"),
        sum_if(~is_true_class).alias("false_claims"),
        F.max_by("wrong_class", confusion_sort_key).alias("confused_with"),
    )
    return class_metrics_df.where(F.col("images") > 0)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the temperature (logit divisor) that calibrates caption confidence to the model's observed accuracy."""
    model = load_default_model(spark, data_dir)()
    class_positions_df = (
        load_label_lookup(spark, data_dir)
        .groupBy(F.col("uid").alias("reviewed_uid"))
        .agg(
            (F.array_position(F.lit(model.class_ids), F.min("class_id")) - 1).alias(
                "true_position"
            )
        )
    )
    position_lookup = Lookup(
        class_positions_df.where(F.col("true_position") >= 0), ["reviewed_uid"]
    )
    logits = model_output(
        F.col("content"),
        lambda: FunctionModel(model.decode, model.logits),
        precision="double",
    )
    examples_df = _load_labelled_objects(spark, data_dir).select(
        "reviewed_uid", logits["values"].alias("logits")
    )
    fit = calibration.fit_temperature(
        position_lookup.join(examples_df).select("true_position", "logits").dropna()
    )
    return create_small_dataframe(
        spark,
        [dataclasses.astuple(fit)],
        "images bigint, divisor double, loss_before double, loss_after double",
    )


def run_classifier_training(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Train and save a ``model``, write an accuracy ``report`` and return the held-out predictions.

    About 25% of the images are held out. Splitting by content hash keeps duplicates in the same split.
    """
    labelled_df = _load_labelled_objects(spark, data_dir)
    is_held_out = F.sha2("content", 256) < "4"
    model_df = image_training.train_classifier(labelled_df.where(~is_held_out))
    saved_model_df = SnapshotTable(spark, f"{output_dir}/model").replace(model_df)
    scored_df = image_training.predict_uids(
        labelled_df.where(is_held_out), saved_model_df
    )
    predictions_df = SnapshotTable(spark, f"{output_dir}/predictions").replace(
        scored_df.select("url", "reviewed_uid", "predicted_uid", "confidence")
    )
    accuracy = F.avg((F.col("predicted_uid") == F.col("reviewed_uid")).cast("int"))
    report_df = predictions_df.agg(
        F.count("*").alias("held_out"), accuracy.alias("accuracy")
    )
    SnapshotTable(spark, f"{output_dir}/report").replace(report_df)
    return predictions_df


def image_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the labelled uploads and return its predictions for the held-out images."""
    return run_classifier_training(
        spark, data_dir, new_work_dir(spark, "image-classifier")
    )
