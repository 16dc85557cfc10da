"""Helpers that control where expensive columns are evaluated in the query plan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    Catalyst pushes a filter below ``withColumn`` by inlining the column's expression, which
    repeats a JSON parse for every field that the filter reads. It doesn't inline generators.
    Filters on the other columns are still pushed down to the scan.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def row_salt(df: DataFrame) -> Column:
    """Return a non-negative salt that distributes rows evenly, including duplicates that span many partitions.

    The salt doesn't depend on row order within a task, so it is stable across task retries.
    """
    hashable_columns = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return F.shiftrightunsigned(
        F.xxhash64(F.spark_partition_id(), *hashable_columns), 1
    )


def search_sorted(
    df: DataFrame, name: str, sorted_array: Column, value: Column, max_length: int
) -> DataFrame:
    """Add the number of elements of an ascending array that are at most ``value``, or null if the array is null.

    Uses a binary search with one projection per bit of ``max_length``, so it stays in whole-stage codegen.
    """
    index = F.col("_found")
    df = df.withColumn("_found", F.when(sorted_array.isNotNull(), 0))
    for bit in reversed(range(max_length.bit_length())):
        probe = index + (1 << bit)
        df = df.withColumn(
            "_found",
            F.when(F.get(sorted_array, probe - 1) <= value, probe).otherwise(index),
        )
    # If inlined into a filter, the search expression would triple in size with every bit.
    return compute_once(df, name, index).drop("_found")
