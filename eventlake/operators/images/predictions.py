"""Convert score vectors to ranked, labelled predictions and captions, without exploding the full vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.vectors import is_above, top_k
from eventlake.operators.columns import compute_once
from eventlake.operators.images.scoring import class_id_at
from eventlake.operators.lookup import Lookup

TOP_K = 5

# The first argument is the phrase, such as "an otter"; the second is the confidence percentage.
CAPTION_TEMPLATES = (
    "This upload shows %1$s (confidence: %2$d%%).",
    "Best match for the new picture: %1$s, scored at %2$d%%.",
    "Just in: %1$s. The model gives it %2$d%%.",
    "At %2$d%%, the top pick is %1$s.",
    "Tagged as %1$s with a %2$d%% score.",
)


def select_top_k_predictions(
    df: DataFrame, k: int = TOP_K, once_per: str | None = None
) -> DataFrame:
    """Replace ``scores`` with ``predictions``: up to ``k`` structs of ``score`` and ``class_id``, highest score first.

    ``once_per`` names an id column to deduplicate on. Duplicates are dropped after reducing vectors to the top ``k``.
    """
    ranked = top_k(F.col("scores"), k)
    if "class_ids" in df.columns:
        ranked = F.transform(
            ranked,
            lambda entry: entry.withField("class_id", class_id_at(entry["class_id"])),
        )
    top_k_df = compute_once(df, "predictions", ranked).drop("scores", "class_ids")
    return top_k_df.dropDuplicates([once_per]) if once_per else top_k_df


def explode_top_k_classes(
    df: DataFrame, k: int = TOP_K, once_per: str | None = None
) -> DataFrame:
    """Replace ``scores`` with one row per top-k class: ``rank_no`` (1-based), ``class_id`` and ``score``."""
    exploded_df = select_top_k_predictions(df, k, once_per).select(
        "*", F.posexplode("predictions").alias("_index", "_class")
    )
    return exploded_df.withColumns(
        {
            "rank_no": F.col("_index") + 1,
            "class_id": F.col("_class.class_id"),
            "score": F.col("_class.score"),
        }
    ).drop("predictions", "_index", "_class")


def label_predictions(df: DataFrame, labels: Lookup, k: int = TOP_K) -> DataFrame:
    """Add the columns of ``labels`` to each of the ``k`` predictions; they are null for an unlabelled class.

    Joins once per rank, because exploding to one row per rank would require a shuffle to rebuild the array.
    """
    rank_cols = [f"_rank_{index}" for index in range(k)]
    for index, rank_col in enumerate(rank_cols):
        prediction = F.get("predictions", index)
        labelled_df = labels.join(
            df.withColumn("class_id", prediction["class_id"]), "left"
        )
        entry = F.struct(prediction["score"].alias("score"), *labels.table.columns)
        df = labelled_df.select(*df.columns, entry.alias(rank_col))
    return df.withColumn(
        "predictions", F.slice(F.array(*rank_cols), 1, F.array_size("predictions"))
    ).drop(*rank_cols)


def filter_confident_predictions(df: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Keep the labelled ``predictions`` that score above the threshold, and add an ``outcome``.

    The outcome is ``'unknown_class'`` if any class lacks a label, regardless of score; else ``'not_confident'`` if
    no score exceeds the threshold; else ``'ok'``. ``predictions`` is null unless the outcome is ``'ok'``.
    """
    above_threshold = F.filter(
        "predictions", lambda prediction: is_above(prediction["score"], threshold)
    )
    outcome = (
        F.when(F.exists("predictions.label", F.isnull), "unknown_class")
        .when(F.size(above_threshold) > 0, "ok")
        .otherwise("not_confident")
    )
    outcomes = compute_once(df, "outcome", outcome)
    return outcomes.withColumn(
        "predictions", F.when(F.col("outcome") == "ok", above_threshold)
    )


def select_top_prediction(df: DataFrame) -> DataFrame:
    """Replace ``predictions`` with the fields of the top prediction, or nulls if there is none."""
    return (
        df.withColumn("_best", F.get("predictions", 0))
        .select("*", "_best.*")
        .drop("_best", "predictions")
    )


def caption_predictions(
    df: DataFrame, templates: Sequence[str] = CAPTION_TEMPLATES
) -> DataFrame:
    """Add ``confidence_pct`` (truncated), ``template_no`` and ``caption`` to rows with a top prediction.

    The template is chosen by hashing the event id, so captions are deterministic across retries and reruns.
    """
    id_hash = F.conv(F.substring(F.md5("event_id"), 1, 8), 16, 10).cast("bigint")
    caption = F.printf(
        F.get(F.lit(list(templates)), F.col("template_no")), "phrase", "confidence_pct"
    )
    return df.withColumns(
        {
            "confidence_pct": (F.col("score").cast("double") * 100).try_cast("int"),
            "template_no": (id_hash % len(templates)).cast("int"),
        }
    ).withColumn("caption", F.when(F.col("phrase").isNotNull(), caption))
