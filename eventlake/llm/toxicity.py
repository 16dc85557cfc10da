"""Toxicity scores from a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Features are binary indicators of hashed n-grams, so an insult counts as much in a long text as in a short one.
Each is scaled by the log ratio of its document frequency in toxic and clean texts. Logistic regression therefore
applies the weakest regularisation to the n-grams that naive Bayes finds most discriminative.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.arrays import slice_batches, is_run_start, string_bytes
from eventlake.llm.frames import broadcast_if_small, checkpoint_and_cleanup
from eventlake.llm.jaccard_join import JoinSettings, find_near_duplicate_groups
from eventlake.llm.text import null_to_empty

_HASH_BITS = 20
# Sentinel feature present in every text, so its frequency is the document count.
_ALL_DOCS_FEATURE = 1 << _HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_BATCH = 1 << 20
# Maps non-alphanumeric ASCII bytes to a space and leaves all other bytes unchanged.
_PUNCTUATION_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_MAX_NEWTON_STEPS = 50
_FIT_BATCH_BYTES = 1 << 24


@dataclass(frozen=True)
class ToxicityModel:
    """Selected n-gram hashes in ascending order, with their log-count ratios and regression weights."""

    ngram_sizes: tuple[int, ...]
    features: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def ngram_hashes(text: str, sizes: Sequence[int]) -> np.ndarray:
    """Return the distinct character n-gram hashes of a text, after lowercasing and padding each end with a space."""
    text = f" {text.lower()} ".encode().translate(_PUNCTUATION_TO_SPACES).decode()
    unique_hashes = np.empty(0, np.uint32)
    for start in range(0, len(text), _CHARS_PER_BATCH):
        code_points = np.frombuffer(
            text[start : start + _CHARS_PER_BATCH + max(sizes)].encode("utf-32-le"),
            "<u4",
        )
        hash_chunks = [unique_hashes]
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for size in range(1, max(sizes) + 1):
            hashes = hashes[:-1]
            hashes = (
                (hashes ^ hashes >> 15) + code_points[size - 1 :]
            ) * _HASH_MULTIPLIER
            if size in sizes:
                hash_chunks.append(hashes >> (32 - _HASH_BITS))
        sorted_hashes = np.sort(np.concatenate(hash_chunks))
        unique_hashes = sorted_hashes[is_run_start(sorted_hashes)]
    return unique_hashes


def join_labels(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic"
) -> DataFrame:
    """Inner join documents to their labels. Null ids and labels are dropped; conflicting labels resolve to 1."""
    unique_labels = (
        labels.where(F.col(label_col).isNotNull())
        .groupBy(id_col)
        .agg(F.max(label_col).alias(label_col))
    )
    return docs.drop(label_col).join(broadcast_if_small(unique_labels), id_col)


def train_toxicity(
    labelled: DataFrame,
    ngram_sizes: Sequence[int] = (3, 4, 5),
    min_g_statistic: float = 20.0,
    dedup_settings: JoinSettings = JoinSettings(),
    max_fit_rows: int = 20_000,
    penalty: float = 10.0,
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a classifier on texts labelled 1 (toxic) or 0.

    N-grams are counted over all examples. Those whose G statistic against the label is at least ``min_g_statistic``
    are selected as features, which stops noisy n-grams from accumulating in long texts. The regression, with an L2
    ``penalty``, is fitted on at most ``max_fit_rows`` examples, sampled by a hash of their text.

    Exact duplicates are merged and labelled by majority vote, with ties resolving to 1. Each near-duplicate group
    under ``dedup_settings`` counts as one example; otherwise the neutral n-grams of a heavily duplicated text would
    appear significant. A group with mixed labels keeps one example per label, since one added word can make a clean
    text toxic.

    Rows with a null label are ignored, and null text is treated as empty. With no selected features, or a single
    class, the model predicts the smoothed fraction of toxic examples for every text; for empty input it predicts 1/3.
    """
    sizes = tuple(ngram_sizes)
    raw_examples = labelled.select(
        null_to_empty(text_col).alias("text"),
        F.col(label_col).cast("boolean").alias("toxic"),
    ).dropna()
    examples = _deduplicate_examples(raw_examples, dedup_settings)
    counts = checkpoint_and_cleanup(_document_frequencies(examples, sizes))
    _, n_toxic, n_clean = counts.where(
        F.col("feature") == _ALL_DOCS_FEATURE
    ).first() or (0, 0, 0)
    significant = counts.withColumn("evidence", _g_statistic(n_toxic, n_clean)).where(
        F.col("evidence") >= min_g_statistic
    )
    selected = (
        significant.where(F.col("feature") != _ALL_DOCS_FEATURE)
        .toArrow()
        .sort_by("feature")
    )
    features, toxic, clean = (
        selected[name].to_numpy() for name in ("feature", "toxic", "clean")
    )
    ratios = np.log((toxic + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n_clean + 2))
    if not len(features):
        return ToxicityModel(
            sizes,
            features,
            ratios,
            ratios,
            float(np.log((n_toxic + 1) / (n_clean + 2))),
        )

    feature_matrix, labels = _collect_training_sample(
        examples, sizes, features, max_fit_rows, n_toxic + n_clean
    )
    weights, bias = _fit_logistic_regression(feature_matrix, ratios, labels, penalty)
    return ToxicityModel(sizes, features, ratios, weights, bias)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Scores depend only on the text, which is not truncated. The results replace input columns of the same names.
    Null text is scored as empty, duplicate rows get the same score, and empty input gives empty output. Requires
    no shuffle.
    """

    @F.arrow_udf("double")
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coefficients = np.zeros(_ALL_DOCS_FEATURE + 1)
        coefficients[model.features] = model.ratios * model.weights
        for texts in batches:
            margins = [
                coefficients[ngram_hashes(text.as_py(), model.ngram_sizes)].sum()
                for text in texts
            ]
            yield pa.array(_sigmoid(np.array(margins) + model.bias))

    scored = docs.withColumn("score", predict_probability(null_to_empty(text_col)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _deduplicate_examples(
    examples: DataFrame, dedup_settings: JoinSettings
) -> DataFrame:
    """Keep the ``text`` with the smallest ``id`` (its 64-bit hash) for each near-duplicate group and label."""
    texts = examples.groupBy("text").agg(
        (2 * F.count_if("toxic") >= F.count("*")).alias("toxic")
    )
    texts = checkpoint_and_cleanup(texts.withColumn("id", F.xxhash64("text")))
    members = find_near_duplicate_groups(texts, dedup_settings, id_col="id").join(
        texts.select("id", "toxic"), "id"
    )
    canonical_ids = members.groupBy("component_id", "toxic").agg(
        F.min("id").alias("id")
    )
    return texts.join(
        broadcast_if_small(texts.select("id").join(canonical_ids, "id", "left_anti")),
        "id",
        "left_anti",
    )


def _document_frequencies(examples: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Count the toxic and clean texts containing each feature, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean, toxic = np.zeros((2, _ALL_DOCS_FEATURE + 1), np.int64)
        for batch in batches:
            for text, is_toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                counts = toxic if is_toxic else clean
                counts[ngram_hashes(text.as_py(), sizes)] += 1
                counts[_ALL_DOCS_FEATURE] += 1
        seen = np.flatnonzero(clean + toxic)
        yield pa.record_batch(
            {"feature": seen, "toxic": toxic[seen], "clean": clean[seen]}
        )

    partial_counts = examples.mapInArrow(
        count_partition, "feature bigint, toxic bigint, clean bigint"
    )
    return partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _g_statistic(n_toxic: int, n_clean: int) -> Column:
    """Return the G statistic: twice the gain in label log-likelihood from splitting on the feature's presence."""

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.ln(count / (toxic + clean))).otherwise(0.0)
            for count in (toxic, clean)
        )

    toxic, clean = F.col("toxic"), F.col("clean")
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    return 2 * (
        split_log_likelihood
        - log_likelihood(F.lit(n_toxic), F.lit(n_clean).cast("bigint"))
    )


class _SparseBinaryMatrix:
    """A binary matrix storing each row's nonzero column indices as packed int32. Every row needs at least one."""

    def __init__(self, rows: pa.Table, column: str, width: int):
        slices = slice_batches(rows.to_batches(), column, _FIT_BATCH_BYTES)
        packed = (string_bytes(batch[column]) for batch in slices)
        self._blocks = [(data.view("<i4"), offsets // 4) for data, offsets in packed]
        self._width = width

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.add.reduceat(column_weights[indices], offsets[:-1])
                for indices, offsets in self._blocks
            ]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(self._width)
        for indices, offsets in self._blocks:
            block_weights, row_weights = np.split(row_weights, [len(offsets) - 1])
            sums += np.bincount(
                indices, np.repeat(block_weights, np.diff(offsets)), self._width
            )
        return sums


def _collect_training_sample(
    examples: DataFrame,
    sizes: Sequence[int],
    features: np.ndarray,
    max_rows: int,
    total_rows: int,
) -> tuple[_SparseBinaryMatrix, np.ndarray]:
    """Collect the feature matrix and labels of at most ``max_rows`` texts. The last column is the bias term."""

    @F.arrow_udf("binary")
    def encode_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        columns = np.full(_ALL_DOCS_FEATURE + 1, -1, "<i4")
        columns[np.append(features, _ALL_DOCS_FEATURE)] = np.arange(len(features) + 1)
        for texts in batches:
            batch_indices = (
                columns[np.append(ngram_hashes(text.as_py(), sizes), _ALL_DOCS_FEATURE)]
                for text in texts
            )
            yield pa.array(
                [indices[indices >= 0].tobytes() for indices in batch_indices],
                pa.binary(),
            )

    # Rehash to avoid sampling bias: deduplication keeps the minimum id, so large groups tend to have small ids.
    candidates = examples.withColumn("draw", F.xxhash64("id") / 2.0**64 + 0.5)
    # Pre-filter to about twice the sample size, so tasks don't send all their rows to the final top-k.
    candidates = candidates.where(F.col("draw") <= 2 * max_rows / total_rows)
    encoded = checkpoint_and_cleanup(
        candidates.select("draw", "id", "toxic", encode_features("text").alias("ones"))
    )
    sample_ids = encoded.select("draw", "id").orderBy("draw", "id").limit(max_rows)
    sample = (
        encoded.join(F.broadcast(sample_ids.select("id")), "id", "left_semi")
        .toArrow()
        .sort_by("id")
    )
    return (
        _SparseBinaryMatrix(sample, "ones", len(features) + 1),
        sample["toxic"].to_numpy(),
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _fit_logistic_regression(
    feature_matrix: _SparseBinaryMatrix,
    ratios: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias using Hessian-free Newton's method with a backtracking line search."""
    scales = np.append(ratios, 1)
    penalties = np.append(np.full(len(ratios), penalty), 0.01)

    def margins(weights: np.ndarray) -> np.ndarray:
        return feature_matrix.row_sums(scales * weights)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, np.where(labels, -1, 1) * margins(weights)).sum()
            + penalties @ weights**2 / 2
        )

    def make_hessian_matvec(
        variances: np.ndarray,
    ) -> Callable[[np.ndarray], np.ndarray]:
        return (
            lambda vector: scales
            * feature_matrix.column_sums(variances * margins(vector))
            + penalties * vector
        )

    weights = np.zeros(len(penalties))
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = _sigmoid(margins(weights))
        gradient = (
            scales * feature_matrix.column_sums(predicted - labels)
            + penalties * weights
        )
        step = _solve_conjugate_gradient(
            make_hessian_matvec(predicted * (1 - predicted)), gradient
        )
        if gradient @ step < 1e-3:
            break
        current_loss = loss(weights)
        weights -= next(
            (
                step / 2**n
                for n in range(20)
                if loss(weights - step / 2**n) < current_loss
            ),
            0,
        )
    return weights[:-1], float(weights[-1])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a positive definite matrix, to a relative residual norm of 1e-3."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    residual_sq = rhs_sq = np.square(rhs).sum()
    while residual_sq > 1e-6 * rhs_sq:
        product = matvec(direction)
        step_size = residual_sq / (direction * product).sum()
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_residual_sq = residual_sq
        residual_sq = np.square(residual).sum()
        direction = residual + residual_sq / prev_residual_sq * direction
    return solution
