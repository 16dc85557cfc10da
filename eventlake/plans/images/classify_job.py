"""The end-to-end classification job, from upload events to captions, plus a standalone query for each stage."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions import vectors
from eventlake.models.image import LinearImageModel, OnnxImageModel
from eventlake.operators.images import classify, events, labels, predictions
from eventlake.operators.images.scoring import (
    BATCH_SIZE,
    ImageModel,
    best_class_and_score,
    score_objects,
)
from eventlake.operators.lookup import Lookup
from eventlake.session import materialize, new_work_dir, run_concurrently
from eventlake.sources.landing import read_numbered_lines
from eventlake.sources.snapshots import SnapshotTable
from eventlake.sources.tables import read_table, scan_table, scan_with_row_locations
from eventlake.sources.web import make_downloader

ModelLoader = Callable[[], ImageModel]

# Decoded photos are large, so neural network inference uses small batches.
_NETWORK_BATCH_SIZE = 64


def load_default_model(
    spark: SparkSession, data_dir: str
) -> Callable[[], LinearImageModel]:
    """Load and validate the linear model in ``model_weights``, and return a loader for tasks to call."""
    model = LinearImageModel.from_table(scan_table(spark, data_dir, "model_weights"))
    return lambda: model


def load_label_lookup(
    spark: SparkSession,
    data_dir: str,
    names_file: str | None = None,
    classes_file: str | None = None,
) -> DataFrame:
    """Load a validated ``class_id, uid, label`` lookup from the two label tables, or from text files if given."""

    def read_lines(path: str | None, table_name: str) -> DataFrame:
        return (
            read_numbered_lines(spark, path)
            if path
            else scan_table(spark, data_dir, table_name)
        )

    return labels.build_label_lookup(
        labels.read_class_uids(read_lines(classes_file, "class_map_lines")),
        labels.read_label_names(read_lines(names_file, "label_name_lines")),
    )


def read_stored_objects(urls_df: DataFrame, data_dir: str) -> DataFrame:
    """Read the stored object for each ``url``. Files are relisted on every call, so streams see new objects."""
    return events.read_requested_objects(
        urls_df,
        scan_with_row_locations(urls_df.sparkSession, data_dir, "stored_objects"),
    )


def _make_object_source(
    spark: SparkSession, data_dir: str, download_hosts: Sequence[str]
) -> events.ObjectSource:
    if download_hosts:
        return lambda resolved_df: events.download_objects(
            resolved_df, lambda: make_downloader(download_hosts)
        )
    return lambda resolved_df: read_stored_objects(resolved_df, data_dir)


def event_classifier(
    spark: SparkSession,
    data_dir: str,
    load_model: ModelLoader | None = None,
    threshold: float = 0.0,
    base_url: str = events.BUCKET_BASE_URL,
    download_hosts: Sequence[str] = (),
    batch_size: int = BATCH_SIZE,
) -> Callable[[DataFrame], DataFrame]:
    """Eagerly validate the model and labels, and return a function that maps events to their outcomes.

    Images are read from ``stored_objects`` unless ``download_hosts`` lists the hosts to download them from.
    """
    load_model, class_labels = run_concurrently(
        spark,
        [
            lambda: resolve_model_loader(spark, data_dir, load_model),
            lambda: classify.build_class_labels(load_label_lookup(spark, data_dir)),
        ],
    )
    fetch = _make_object_source(spark, data_dir, download_hosts)
    return lambda df: classify.classify_events(
        df, fetch, load_model, class_labels, threshold, base_url, batch_size
    )


def resolve_model_loader(
    spark: SparkSession, data_dir: str, load_model: ModelLoader | None
) -> ModelLoader:
    """Return ``load_model`` or the default loader. The model is loaded once up front to fail fast if invalid."""
    if load_model is None:
        return load_default_model(spark, data_dir)
    load_model()
    return load_model


def run_classification_job(
    spark: SparkSession, data_dir: str, output_dir: str, **settings
) -> DataFrame:
    """Overwrite the ``outcomes`` and ``outbox`` tables under ``output_dir``, and return the outcomes.

    ``settings``, such as ``load_model``, are forwarded to ``event_classifier``.
    """
    classified_df = event_classifier(spark, data_dir, **settings)(
        read_table(spark, data_dir, "cloud_events")
    )
    outcomes_df = SnapshotTable(spark, f"{output_dir}/outcomes").replace(
        classified_df.select(
            "event_id",
            "outcome",
            "status",
            "url",
            "class_id",
            "phrase",
            "confidence_pct",
            "caption",
        )
    )
    SnapshotTable(spark, f"{output_dir}/outbox").replace(
        classify.build_outbox_rows(outcomes_df)
    )
    return outcomes_df


def image_classification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one outcome per upload event, with a caption for each successfully classified image."""
    return run_classification_job(
        spark, data_dir, new_work_dir(spark, "classification-job")
    )


def run_label_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    names_file: str | None = None,
    classes_file: str | None = None,
) -> DataFrame:
    """Overwrite ``label_lookup`` from the label tables or text files. Nothing is written if validation fails."""
    lookup_df = load_label_lookup(spark, data_dir, names_file, classes_file)
    return SnapshotTable(spark, f"{output_dir}/label_lookup").replace(lookup_df)


def label_lookup_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the lookup from class id to uid and label."""
    return run_label_build(spark, data_dir, new_work_dir(spark, "labels"))


def label_phrases(
    spark: SparkSession, data_dir: str, plurals: Mapping[str, bool] | None = None
) -> DataFrame:
    """Return the noun and article used in captions for each class."""
    return labels.add_label_phrases(load_label_lookup(spark, data_dir), plurals).drop(
        "uid", "label"
    )


def cloud_event_urls(
    spark: SparkSession, data_dir: str, base_url: str = events.BUCKET_BASE_URL
) -> DataFrame:
    """Return each event's type and object URL, or the reason no URL could be resolved."""
    return (
        events.extract_event_urls(read_table(spark, data_dir, "cloud_events"), base_url)
        .drop("event_time")
        .distinct()
    )


def _load_resolved_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        cloud_event_urls(spark, data_dir).select("event_id", "url").dropna()
    )


def run_object_fetch(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Overwrite ``fetched`` (content, deduplicated by URL) and ``failed_downloads``, and return one row per event."""
    resolved_df = _load_resolved_events(spark, data_dir)
    objects_df = read_stored_objects(resolved_df, data_dir)
    results_df = events.fetch_objects(
        resolved_df, SnapshotTable(spark, f"{output_dir}/fetched").replace(objects_df)
    )
    failures_df = results_df.where(~F.col("fetched")).select("event_id", "url")
    SnapshotTable(spark, f"{output_dir}/failed_downloads").replace(failures_df)
    return results_df


def object_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch status, size and checksum of each event's object."""
    return run_object_fetch(spark, data_dir, new_work_dir(spark, "fetch"))


def run_object_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    load_model: ModelLoader | None = None,
) -> DataFrame:
    """Overwrite the ``scores`` table with the ``url, status, scores`` of every stored object, and return it."""
    objects_df = read_table(spark, data_dir, "stored_objects").select("url", "content")
    scored_df = score_objects(
        objects_df, load_model or load_default_model(spark, data_dir)
    )
    return SnapshotTable(spark, f"{output_dir}/scores").replace(scored_df)


def object_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored object's top class, with the entropy of its scores as a measure of uncertainty."""
    scored_df = run_object_scoring(spark, data_dir, new_work_dir(spark, "scoring"))
    return scored_df.select(
        "url",
        "status",
        *best_class_and_score(),
        vectors.entropy(F.col("scores")).alias("entropy"),
    )


def score_uploads_with_network(
    spark: SparkSession,
    data_dir: str,
    onnx_model: bytes | str,
    decode: Callable[[bytes], np.ndarray],
) -> DataFrame:
    """Return each resolved event's ``status``, top class and score from a pretrained ONNX model.

    For JPEG photos, ``decode`` should be ``read_photo`` with the side length that the model expects.
    """
    resolved_df = _load_resolved_events(spark, data_dir)
    photos_df = read_stored_objects(resolved_df, data_dir)
    scored_df = score_objects(
        photos_df, lambda: OnnxImageModel(onnx_model, decode), _NETWORK_BATCH_SIZE
    )
    results_df = scored_df.select("url", "status", *best_class_and_score())
    return (
        Lookup(results_df, ["url"])
        .join(resolved_df, "left")
        .fillna({"status": "fetch_failed"})
    )


def load_top_k_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated score vectors and keep the top five ``predictions`` of each."""
    return predictions.select_top_k_predictions(
        read_table(spark, data_dir, "score_vectors"), once_per="event_id"
    )


def top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring classes for each event, without applying a threshold."""
    ranked_df = predictions.explode_top_k_classes(
        read_table(spark, data_dir, "score_vectors"), once_per="event_id"
    )
    return ranked_df.select("event_id", "rank_no", "class_id", "score")


def _load_event_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    class_labels = classify.build_class_labels(load_label_lookup(spark, data_dir))
    return classify.label_and_filter_predictions(
        load_top_k_predictions(spark, data_dir), class_labels
    )


def labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each event's ranked, labelled predictions above the confidence threshold, and return a summary."""
    label_score_pairs = F.transform(
        "predictions",
        lambda pred: F.struct(
            pred["label"].alias("label"), pred["score"].cast("double").alias("score")
        ),
    )
    pairs_df = _load_event_predictions(spark, data_dir).select(
        "event_id", "outcome", label_score_pairs.alias("pairs")
    )
    return (
        SnapshotTable.in_work_folder(spark, "predictions")
        .replace(pairs_df)
        .select(
            "event_id",
            "outcome",
            F.zeroifnull(F.array_size("pairs")).alias("predictions"),
            F.array_join("pairs.label", "|").alias("label_list"),
            F.get("pairs.score", 0).alias("best_score"),
            F.aggregate(
                "pairs.score", F.lit(0.0), lambda total, score: total + score
            ).alias("score_sum"),
        )
    )


def prediction_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a caption for the top prediction of each scored event."""
    top_df = predictions.select_top_prediction(
        _load_event_predictions(spark, data_dir).where("outcome = 'ok'")
    )
    captioned_df = predictions.caption_predictions(top_df)
    return captioned_df.select(
        "event_id", "class_id", "phrase", "confidence_pct", "template_no", "caption"
    )
