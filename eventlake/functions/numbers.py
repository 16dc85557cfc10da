"""Numeric parsing and statistics that are robust to dirty input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def finite_or_null(value: Column) -> Column:
    """Replace infinities and NaN with null."""
    return F.when(F.abs(value) < math.inf, value)


def text_to_float(text: Column) -> Column:
    """Parse a decimal string as a 32-bit float; null if invalid. A plain cast would also accept ``1f`` and ``NaN``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("float")))


def text_to_int(text: Column) -> Column:
    """Parse digits with an optional sign and surrounding spaces as a 32-bit integer; null if invalid."""
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def sample_stddev(column: str) -> Column:
    """Compute the sample standard deviation, returning exactly 0 if all values are equal.

    Merging partial aggregates can introduce floating-point error, which would flag equal values as outliers.
    """
    return F.stddev_samp(column) * (F.min(column) != F.max(column)).cast("double")


def distinct_sketch(value: Column) -> Column:
    """Aggregate values into a mergeable HyperLogLog sketch (16 kB, 0.8% standard error)."""
    return F.hll_sketch_agg(value, 14)


def hash_bucket(num_buckets: int, *columns: Column | str) -> Column:
    """Hash the columns to a bucket from 0 to ``num_buckets - 1``. The result is deterministic across retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")
