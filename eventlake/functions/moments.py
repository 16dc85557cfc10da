"""Mergeable summary statistics, stored as a struct of ``count, sum, squares, min, max``.

``squares`` is the sum of squared deviations from the mean. Summaries of disjoint row sets merge into the
summary of their union, so rollups and late-arriving data never require rescanning the original values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def of(column: str) -> Column:
    """Aggregate the non-null values of a column into a summary struct."""
    value = F.col(column).cast("double")
    sum_sq_dev = F.zeroifnull(F.var_pop(value) * F.count(value))
    return _summary_struct(
        F.count(value),
        F.zeroifnull(F.sum(value)),
        sum_sq_dev,
        F.min(value),
        F.max(value),
    )


def merge(partials: Column) -> Column:
    """Aggregate partial summaries into a single summary."""
    count = F.sum(partials["count"])
    total = F.sum(partials["sum"])
    # Compute the weighted between-group variation using centred covariances. The textbook difference of
    # two large sums suffers from catastrophic cancellation when the values are nearly equal.
    partial_mean = mean(partials)
    variation = F.covar_pop(partials["sum"], partial_mean) - F.try_divide(
        total, count
    ) * F.covar_pop(partials["count"], partial_mean)
    sum_sq_dev = F.sum(partials["squares"]) + F.greatest(
        variation * F.count(partial_mean), F.lit(0.0)
    )
    return _summary_struct(
        count, total, sum_sq_dev, F.min(partials["min"]), F.max(partials["max"])
    )


def mean(summary: Column) -> Column:
    """Return the mean, or null if the summary is empty."""
    return F.try_divide(summary["sum"], summary["count"])


def stddev(summary: Column) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 if all values are equal."""
    sum_sq_dev = F.when(summary["min"] == summary["max"], 0.0).otherwise(
        summary["squares"]
    )
    return F.when(summary["count"] > 1, F.sqrt(sum_sq_dev / (summary["count"] - 1)))


def _summary_struct(
    count: Column, total: Column, sum_sq_dev: Column, minimum: Column, maximum: Column
) -> Column:
    return F.struct(
        count.alias("count"),
        total.alias("sum"),
        sum_sq_dev.alias("squares"),
        minimum.alias("min"),
        maximum.alias("max"),
    )
