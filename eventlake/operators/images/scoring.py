"""Run inference on stored objects with a user-supplied image model, in Arrow batches."""

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions import vectors

BATCH_SIZE = 1024


class ImageModel(Protocol):
    """The model interface required by the scoring operators.

    A score's index is its class id, unless the model defines ``class_ids``: one id per index, in ascending order.
    """

    def decode(self, content: bytes) -> np.ndarray:
        """Decode an object into a fixed-shape input tensor. Raises if it is not a valid image."""

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return one row of class scores per tensor in the batch."""


def model_output(
    content: Column,
    load_model: Callable[[], ImageModel],
    batch_size: int = BATCH_SIZE,
    precision: str = "float",
) -> Column:
    """Run the model on ``content`` and return a struct of ``values`` and ``class_ids``.

    ``values`` is an array of ``'float'`` or ``'double'``, or null if the content is not a valid image.
    ``class_ids`` is null unless the ids differ from the indices. ``load_model`` runs once per task,
    and ``predict`` receives at most ``batch_size`` images at a time.
    """
    value_type = pa.type_for_alias(precision)

    @F.arrow_udf(f"values array<{precision}>, class_ids array<int>")
    def run_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        ids = np.asarray(getattr(model, "class_ids", ()))
        class_ids = pa.scalar(
            None if (ids == np.arange(len(ids))).all() else ids.tolist(),
            pa.list_(pa.int32()),
        )
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                values = _predict(
                    model, batch[start : start + batch_size].to_pylist(), value_type
                )
                yield pa.StructArray.from_arrays(
                    [values, pa.repeat(class_ids, len(values))], ["values", "class_ids"]
                )

    # Marked non-deterministic so that a filter on the output doesn't run the model a second time.
    return run_model.asNondeterministic()(content)


def _predict(
    model: ImageModel, contents: list[bytes | None], value_type: pa.DataType
) -> pa.Array:
    tensors = [_decode_or_none(model, content) for content in contents]
    is_image = np.array([tensor is not None for tensor in tensors])
    if not is_image.any():
        return pa.nulls(len(contents), pa.list_(value_type))
    outputs = model.predict(
        np.stack([tensor for tensor in tensors if tensor is not None])
    )
    offsets = np.concatenate([[0], is_image.cumsum() * outputs.shape[1]]).astype(
        np.int32
    )
    values = pa.array(outputs.astype(value_type.to_pandas_dtype()).ravel())
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_image))


def _decode_or_none(model: ImageModel, content: bytes | None) -> np.ndarray | None:
    """Decode ``content``, or return ``None`` on failure. ``ImportError`` propagates, as it affects every object."""
    try:
        return None if content is None else model.decode(content)
    except ImportError:
        raise
    except Exception:
        return None


def score_objects(
    objects: DataFrame,
    load_model: Callable[[], ImageModel],
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Replace ``content`` with ``scores`` and a ``status``: ``'scored'``, ``'bad_image'`` or ``'no_content'``.

    If the model's ids have gaps, ``class_ids`` holds each score's class id. Otherwise it is null and the
    score's index is its class id.
    """
    status = (
        F.when(F.col("content").isNull(), "no_content")
        .when(F.col("scores").isNull(), "bad_image")
        .otherwise("scored")
    )
    output_df = objects.withColumn(
        "_output", model_output(F.col("content"), load_model, batch_size)
    )
    scored_df = output_df.withColumns(
        {"scores": F.col("_output.values"), "class_ids": F.col("_output.class_ids")}
    )
    return scored_df.withColumn("status", status).drop("content", "_output")


def class_id_at(index: Column) -> Column:
    """Return the class id for an index into the ``scores`` array from ``score_objects``."""
    return F.coalesce(F.get("class_ids", index), index)


def best_class_and_score() -> list[Column]:
    """Return the ``best_class`` and ``best_score`` columns for the output of ``score_objects``."""
    return [
        class_id_at(vectors.best_class(F.col("scores"))).alias("best_class"),
        F.array_max("scores").alias("best_score"),
    ]
