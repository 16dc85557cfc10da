"""Image models for the scoring operators: a linear classifier and a wrapper for ONNX networks."""

import io
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

GRID_SIZE = 8
NUM_FEATURES = GRID_SIZE * GRID_SIZE

_PGM_HEADER = re.compile(rb"P5\n([0-9]{1,9}) ([0-9]{1,9})\n255\n")


def read_pgm(content: bytes) -> np.ndarray:
    """Decode a binary greyscale PGM file into pixels. Width and height must be positive multiples of 8."""
    header = _PGM_HEADER.match(content)
    if not header:
        raise ValueError("not a binary PGM file")
    width, height = int(header[1]), int(header[2])
    if (
        width % GRID_SIZE
        or height % GRID_SIZE
        or not 0 < width * height == len(content) - header.end()
    ):
        raise ValueError(f"not a whole image of {GRID_SIZE} x {GRID_SIZE} equal blocks")
    return np.frombuffer(content, np.uint8, offset=header.end()).reshape(height, width)


def block_features(content: bytes) -> np.ndarray:
    """Extract 64 features from a PGM image: the mean brightness, in [0, 1], of each block of an 8 x 8 grid."""
    pixels = read_pgm(content)
    height, width = pixels.shape
    sums = pixels.reshape(
        GRID_SIZE, height // GRID_SIZE, GRID_SIZE, width // GRID_SIZE
    ).sum(axis=(1, 3))
    return sums.ravel() / (pixels.size // NUM_FEATURES * 255)


def read_photo(content: bytes, size: int) -> np.ndarray:
    """Decode a JPEG or PNG into a channels-first ``size`` x ``size`` RGB array in [0, 1]. Requires Pillow."""
    from PIL import Image

    try:
        photo = Image.open(io.BytesIO(content)).convert("RGB").resize((size, size))
    except (OSError, Image.DecompressionBombError) as error:
        raise ValueError("not a readable photo") from error
    return np.asarray(photo, np.float32).transpose(2, 0, 1) / 255


@dataclass(frozen=True)
class FunctionModel:
    """An image model defined by ``decode`` and ``predict`` callables."""

    decode: Callable[[bytes], np.ndarray]
    predict: Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LinearImageModel:
    """A softmax classifier over the block features, with one row of ``weights`` per class id."""

    class_ids: np.ndarray
    biases: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_table(cls, model_weights: DataFrame) -> "LinearImageModel":
        """Load ``class_index, bias, weights`` rows. Raises ``ValueError`` if there are none or any is invalid."""
        rows = sorted(model_weights.select("class_index", "bias", "weights").collect())
        if not rows:
            raise ValueError("A model needs at least one class")
        for class_id, bias, weights in rows:
            if (
                len(weights) != NUM_FEATURES
                or not np.isfinite(np.array([bias, *weights], float)).all()
            ):
                raise ValueError(
                    f"Class {class_id} doesn't have a finite bias and {NUM_FEATURES} finite weights"
                )
        return cls(*map(np.array, zip(*rows)))

    def decode(self, content: bytes) -> np.ndarray:
        return block_features(content)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return logits with one column per entry of ``class_ids``."""
        # Unlike a BLAS product, einsum sums every row in the same order, so identical images get identical scores.
        return np.einsum("if,cf->ic", features, self.weights) + self.biases

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return softmax probabilities with one column per entry of ``class_ids``."""
        logits = self.logits(inputs)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class OnnxImageModel:
    """A pretrained network that maps a batch of image tensors to class probabilities.

    ``network`` is the ONNX file's bytes or a path that every executor can read. Build the model inside
    ``load_model``, so that each task opens one inference session.
    """

    def __init__(self, network: bytes | str, decode: Callable[[bytes], np.ndarray]):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            network, options, providers=["CPUExecutionProvider"]
        )
        self.decode = decode

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        feed = {self._session.get_inputs()[0].name: inputs.astype(np.float32)}
        return self._session.run(None, feed)[0].reshape(len(inputs), -1)
