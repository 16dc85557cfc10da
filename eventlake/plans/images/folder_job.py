"""Classification of a directory of image files using plain-text label files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.images import classify
from eventlake.plans.images.classify_job import (
    ModelLoader,
    resolve_model_loader,
    load_label_lookup,
)
from eventlake.sources.landing import read_object_files
from eventlake.sources.snapshots import SnapshotTable


def run_image_folder_job(
    spark: SparkSession,
    image_dir: str,
    output_dir: str,
    names_file: str,
    classes_file: str,
    load_model: ModelLoader | None = None,
    model_dir: str | None = None,
    threshold: float = 0.0,
) -> DataFrame:
    """Overwrite the ``predictions`` table with the top five labelled classes for each file under ``image_dir``.

    Uses ``load_model`` if given, otherwise the ``model_weights`` in ``model_dir``. The model and label files are
    validated before any image is read. Files are identified by their relative ``path``. A file that isn't a valid
    image or can't be labelled produces a single row with ``rank_no`` 0 and the reason in ``outcome``.
    """
    if not (load_model or model_dir):
        raise ValueError(
            "Give load_model, or a model_dir that holds the table model_weights"
        )
    class_labels = classify.build_class_labels(
        load_label_lookup(spark, image_dir, names_file, classes_file)
    )
    files_df = read_object_files(spark, image_dir, base_url="").select(
        F.col("url").alias("path"), "content"
    )
    classified_df = classify.classify_objects(
        files_df,
        resolve_model_loader(spark, model_dir, load_model),
        class_labels,
        threshold,
    )
    ranked_df = classified_df.select(
        "path", "outcome", F.posexplode_outer("predictions").alias("place", "best")
    ).select(
        "path",
        F.zeroifnull(F.col("place") + 1).alias("rank_no"),
        "outcome",
        "best.class_id",
        "best.label",
        "best.score",
    )
    return SnapshotTable(spark, f"{output_dir}/predictions").replace(ranked_df)
