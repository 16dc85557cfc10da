"""Train a linear image classifier on hand-labelled uploads using linear discriminant analysis.

The fit needs only each class's mean and one pooled covariance, so it takes a few aggregations and no
iteration, and the classes stay distributed. The result has the schema of the bundled model and can replace it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.models.arrays import as_matrix, sum_over_batches
from eventlake.models.image import (
    NUM_FEATURES,
    FunctionModel,
    LinearImageModel,
    block_features,
)
from eventlake.operators.images.scoring import (
    best_class_and_score,
    model_output,
    score_objects,
)
from eventlake.operators.lookup import Lookup
from eventlake.operators.ordered import prepare_ordered_rows, running_sum
from eventlake.session import materialize, create_small_dataframe

CLASSIFIER_SCHEMA = "class_index bigint, uid string, bias float, weights array<float>"

# The covariance is shrunk towards a scaled identity matrix, with a prior weight of this many images.
_SHRINKAGE_PRIOR_IMAGES = NUM_FEATURES**2
# Variance floor corresponding to one grey level, the precision limit of the features.
_MIN_VARIANCE = (1 / 255) ** 2


def train_classifier(labelled: DataFrame) -> DataFrame:
    """Train a model to predict ``reviewed_uid`` from ``content``. Returns one ``CLASSIFIER_SCHEMA`` row per uid."""
    extractor = FunctionModel(block_features, lambda features: features)
    features = model_output(F.col("content"), lambda: extractor)["values"].alias(
        "features"
    )
    examples = materialize(
        labelled.select(F.col("reviewed_uid").alias("uid"), features).dropna()
    )
    mean = F.array(*(F.avg(F.col("features")[index]) for index in range(NUM_FEATURES)))
    class_stats = examples.groupBy("uid").agg(
        F.count("*").alias("images"), mean.alias("mean"), F.lit(0).alias("model")
    )
    classes = prepare_ordered_rows(class_stats, ["model"], ["uid"])
    class_count, image_count = classes.rows.agg(F.count("*"), F.sum("images")).first()
    if not class_count:
        return create_small_dataframe(labelled.sparkSession, [], CLASSIFIER_SCHEMA)

    def compute_second_moments(batch: pa.RecordBatch) -> np.ndarray:
        matrix = as_matrix(batch["features"])
        return (matrix.T * batch["weight"].to_numpy()) @ matrix

    # Within-class scatter is the images' second moments minus those of the class means, weighted by class size.
    terms = examples.select("features", F.lit(1).alias("weight")).union(
        classes.rows.select("mean", -F.col("images"))
    )
    scatter = sum_over_batches(terms, compute_second_moments).reshape(
        NUM_FEATURES, NUM_FEATURES
    )
    precision = np.linalg.inv(_shrunk_covariance(scatter, image_count - class_count))

    @F.arrow_udf("bias float, weights array<float>")
    def fit_discriminant(means: pa.Array, class_sizes: pa.Array) -> pa.Array:
        weights = as_matrix(means) @ precision
        biases = (
            np.log(class_sizes.to_numpy() / image_count)
            - (weights * as_matrix(means)).sum(axis=1) / 2
        )
        fields = biases.astype(np.float32), pa.array(list(weights.astype(np.float32)))
        return pa.StructArray.from_arrays(fields, ["bias", "weights"])

    fitted = classes.scan(number=running_sum(F.lit(1))).rows.withColumn(
        "fit", fit_discriminant("mean", "images")
    )
    return fitted.select((F.col("number") - 1).alias("class_index"), "uid", "fit.*")


def _shrunk_covariance(scatter: np.ndarray, dof: int) -> np.ndarray:
    variance = max(np.trace(scatter) / NUM_FEATURES / max(dof, 1), _MIN_VARIANCE)
    return (scatter + _SHRINKAGE_PRIOR_IMAGES * variance * np.eye(NUM_FEATURES)) / (
        dof + _SHRINKAGE_PRIOR_IMAGES
    )


def predict_uids(objects: DataFrame, classifier: DataFrame) -> DataFrame:
    """Return the valid images in ``objects`` with the classifier's ``predicted_uid`` and ``confidence``."""
    if classifier.isEmpty():
        return (
            objects.drop("content")
            .limit(0)
            .withColumns({"confidence": F.lit(0.0), "predicted_uid": F.lit("")})
        )
    model = LinearImageModel.from_table(classifier)
    scored = score_objects(objects, lambda: model).where(F.col("status") == "scored")
    best_class, best_score = best_class_and_score()
    predictions = scored.withColumns(
        {"class_index": best_class, "confidence": best_score.cast("double")}
    )
    uid_lookup = Lookup(
        classifier.select("class_index", F.col("uid").alias("predicted_uid")),
        ["class_index"],
    )
    return uid_lookup.join(predictions.drop("scores", "class_ids", "status")).drop(
        "class_index"
    )
