"""Filtering on columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows like `where`, but prevent predicate pushdown.

    Spark pushes a filter down by inlining a column's expression at every reference. That helps for
    simple columns, but repeats expensive work for parsed fields or medians.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(1))))).drop("_kept")
