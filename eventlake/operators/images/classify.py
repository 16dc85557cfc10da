"""Classify upload events, producing one outcome per event and a caption for each classified image."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.images import predictions
from eventlake.operators.images.events import (
    BUCKET_BASE_URL,
    ObjectSource,
    extract_event_urls,
)
from eventlake.operators.images.labels import add_label_phrases
from eventlake.operators.images.scoring import BATCH_SIZE, ImageModel, score_objects
from eventlake.operators.lookup import Lookup
from eventlake.session import materialize

# The HTTP status reported for each outcome. Unsupported events have a null status.
OUTCOME_STATUS = {
    "ok": 200,
    "malformed": 500,
    "bad_image": 500,
    "unknown_class": 500,
    "fetch_failed": 503,
    "not_confident": 503,
}


def build_class_labels(
    lookup_df: DataFrame, plural_overrides: Mapping[str, bool] | None = None
) -> Lookup:
    """Build a lookup of each class's label, noun and phrase, keyed by ``class_id``."""
    return Lookup(add_label_phrases(lookup_df, plural_overrides), ["class_id"])


def label_and_filter_predictions(
    top_k_df: DataFrame, labels: Lookup, threshold: float = 0.0
) -> DataFrame:
    """Label each row's top-k predictions and keep those scoring above ``threshold``."""
    return predictions.filter_confident_predictions(
        predictions.label_predictions(top_k_df, labels), threshold
    )


def classify_objects(
    objects: DataFrame,
    load_model: Callable[[], ImageModel],
    labels: Lookup,
    threshold: float = 0.0,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Replace non-null ``content`` with an ``outcome`` and, if that is ``'ok'``, the labelled ``predictions``."""
    scored_df = score_objects(objects, load_model, batch_size)
    labelled_df = label_and_filter_predictions(
        predictions.select_top_k_predictions(scored_df), labels, threshold
    )
    outcome = F.when(F.col("status") == "scored", F.col("outcome")).otherwise(
        F.col("status")
    )
    return labelled_df.withColumn("outcome", outcome).drop("status")


def classify_events(
    events: DataFrame,
    fetch: ObjectSource,
    load_model: Callable[[], ImageModel],
    labels: Lookup,
    threshold: float = 0.0,
    base_url: str = BUCKET_BASE_URL,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return one row per distinct event with its ``outcome``, ``status``, ``url``, top class and caption.

    The first failing stage determines the outcome. Each image is scored once, however many events reference
    it, and only a compact classification result is joined back to the events.
    """
    resolved_df = materialize(extract_event_urls(events, base_url).distinct())
    labelled_df = classify_objects(
        fetch(resolved_df).dropna(subset="content"),
        load_model,
        labels,
        threshold,
        batch_size,
    )
    results = predictions.select_top_prediction(labelled_df).select(
        "url", F.col("outcome").alias("verdict"), "class_id", "noun", "phrase", "score"
    )
    outcome = F.coalesce(
        F.nullif("outcome", F.lit("resolved")), "verdict", F.lit("fetch_failed")
    )
    status_map = F.map_from_arrays(
        F.lit(list(OUTCOME_STATUS)), F.lit(list(OUTCOME_STATUS.values()))
    )
    outcomes = (
        Lookup(results, ["url"])
        .join(resolved_df, "left")
        .withColumn("outcome", outcome)
        .drop("verdict")
    )
    return predictions.caption_predictions(outcomes).withColumn(
        "status", F.try_element_at(status_map, "outcome")
    )


def build_outbox_rows(outcomes: DataFrame) -> DataFrame:
    """Build the outbox rows to post: the caption and image URL of each successfully classified event."""
    return outcomes.where(F.col("outcome") == "ok").select(
        "event_id",
        F.col("url").alias("media_url"),
        "phrase",
        "confidence_pct",
        "caption",
    )
