"""Assign row numbers in sort order without moving all rows to a single partition."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    struct,
)

from barsmith.operators.slices import SlicedFrame
from barsmith.workspace import materialize

# Spark part file names contain the writing task's number and a per-task file counter.
_PART_FILE_PATTERN = r"^part-(\d+)-.*[.-]c(\d+)\."


def with_row_number(df: DataFrame, output_col: str, *order_cols: str) -> DataFrame:
    """Add a zero-based row number ordered by `order_cols`, which must uniquely identify rows."""
    sorted_df = df.orderBy(*order_cols).withColumn("slice", spark_partition_id())
    numbered = SlicedFrame(materialize(sorted_df, "sorted"), [], order_cols).with_sums(
        rows=lit(1)
    )
    return numbered.select(*df.columns, col("rows_before").alias(output_col))


def with_file_order(df: DataFrame, output_col: str) -> DataFrame:
    """Add a sort key for the row order in the source Parquet files, falling back to input order.

    Spark reads files by size rather than by name, so a sorted table is not read back in order.
    Sorting by name is not enough: the numbers exceed their padding at task 100,000 and file 1,000.
    """
    file_name = col("_metadata.file_name")
    task_id, file_counter = (
        regexp_extract(file_name, _PART_FILE_PATTERN, group)
        .try_cast("int")
        .alias(field_name)
        for group, field_name in enumerate(("task", "turn"), start=1)
    )
    try:
        return df.withColumn(
            output_col, struct(task_id, file_counter, file_name, "_metadata.row_index")
        )
    except AnalysisException:
        return df.withColumn(output_col, monotonically_increasing_id())
