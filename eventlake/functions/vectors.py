"""Helpers for score vectors: arrays indexed by zero-based class id."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def top_k(scores: Column, k: int) -> Column:
    """Return the top ``k`` ``(score, class_id)`` structs. NaN ranks first and ties go to the higher class id."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")

    def take_top_k(values: Column) -> Column:
        return F.slice(F.sort_array(values, asc=False), 1, k)

    def get_candidates(cutoff: Column) -> Column:
        ids = F.filter(
            F.sequence(F.lit(0), F.size(scores) - 1),
            lambda class_id: F.get(scores, class_id) >= cutoff,
        )
        return F.transform(
            ids,
            lambda class_id: F.struct(
                scores[class_id].alias("score"), class_id.alias("class_id")
            ),
        )

    # Primitives sort much faster than structs, so only build structs for classes at or above the k-th highest score.
    return take_top_k(
        F.flatten(F.transform(F.array(F.array_min(take_top_k(scores))), get_candidates))
    )


def best_class(scores: Column) -> Column:
    """Return the argmax class id without sorting. Ties go to the higher class id."""
    return (
        F.size(scores) - F.array_position(F.reverse(scores), F.array_max(scores))
    ).cast("int")


def entropy(scores: Column) -> Column:
    """Compute the Shannon entropy in nats over the positive scores."""

    def add_entropy_term(acc: Column, score: Column) -> Column:
        return F.when(score > 0, acc - score.cast("double") * F.ln(score)).otherwise(
            acc
        )

    return F.aggregate(scores, F.lit(0.0), add_entropy_term)


def is_above(score: Column, threshold: Column | float) -> Column:
    """Check whether a score, cast to double, is strictly above a threshold. Returns false for a NaN score."""
    return ~F.isnan(score) & (score.cast("double") > threshold)
