"""Skew-resistant window calculations over ordered groups.

A window partitioned by ticker and day would send the largest group to a single task. This module
counts each group first and splits oversized ones into ordered ranges called *slices*. Windows run
within a slice, and only a fixed amount of data per slice, such as its total or its boundary rows,
goes into a second window over the group. The task count scales with the row count, so the size of
each sort stays bounded as the table grows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from barsmith.functions.numbers import min_max_scale
from barsmith.operators.small import broadcast_if_small
from barsmith.workspace import materialize

TICKER_DAY_KEYS = ("ticker", "day")
PRINT_ORDER = ("time_ns", "sequence_number", "price", "size")
PARTS_PER_CUT = 1024
ROWS_PER_TASK = 500_000

_MIN_SLICE_ROWS = 10_000
_MAX_SLICE_ROWS = ROWS_PER_TASK // 2
_SLICES_PER_TASK = 4


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class SlicedFrame:
    """Rows whose `slice` column is non-decreasing within each `group` when sorted by `order`.

    `is_cut` is false if every group is a single slice, so no cross-slice step is needed.
    `parts` may hold the same rows as unsplit and split groups, so unsplit ones can skip that step.
    `row_count` is the number of rows, if `split_into_slices` has counted them.
    """

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    is_cut: bool = True
    parts: Sequence[SlicedFrame] = ()
    row_count: int = 0

    def within(self) -> WindowSpec:
        """Return the ordered window over a single slice."""
        keys = [*self.group, "slice"] if self.is_cut else self.group
        return Window.partitionBy(*keys).orderBy(*self.order)

    def with_sums(self, **values: Column) -> DataFrame:
        """Add `<name>_before`, the sum over the group's preceding rows, and `<name>_overall`."""
        return self._with_running(
            values, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
        )

    def with_maxima(self, **values: Column) -> DataFrame:
        """Like `with_sums` for maxima; `<name>_before` is null, not 0, for a group's first row."""
        return self._with_running(values, F.max, greatest)

    def with_neighbours(self, column: str, reach: int) -> DataFrame:
        """Add `around`, an array of `column` values from the `reach` rows on either side.

        The array is ordered, and padded with nulls at group boundaries. Expects a frame returned
        by `split_into_slices`.
        """

        def neighbour_values(window: WindowSpec) -> Column:
            offsets = [offset for offset in range(-reach, reach + 1) if offset]
            return array(*(lead(column, offset).over(window) for offset in offsets))

        if self.parts:
            return self.by_part(lambda part: part.with_neighbours(column, reach))
        if not self.is_cut:
            return self.rows.withColumn("around", neighbour_values(self.within()))

        slice_window = self.within()
        full_slice_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        numbered = self.rows.withColumns(
            {
                "place": row_number().over(slice_window),
                "length": count("*").over(full_slice_window),
            }
        )

        def is_near_boundary(distance: int) -> Column:
            return least("place", col("length") - col("place") + 1) <= distance

        # Find neighbours in adjacent slices with a second window over the group's boundary rows.
        boundary_window = Window.partitionBy(*self.group).orderBy("slice", "place")
        boundary_rows = numbered.filter(is_near_boundary(2 * reach)).withColumn(
            "around", neighbour_values(boundary_window)
        )
        slice_rows = numbered.withColumn("around", neighbour_values(slice_window))
        combined = slice_rows.filter(~is_near_boundary(reach)).unionByName(
            boundary_rows.filter(is_near_boundary(reach))
        )
        return combined.select(*self.rows.columns, "around")

    def by_part(self, transform: Callable[[SlicedFrame], DataFrame]) -> DataFrame:
        """Transform each part and union the results, so unsplit groups avoid another shuffle."""
        return reduce(DataFrame.unionByName, map(transform, self.parts or [self]))

    def regroup(self, summaries: DataFrame, *extra_keys: str) -> DataFrame:
        """Repartition slice summaries by group, scaling the partition count with the row count.

        There may be one summary per row, so a fixed partition count would not bound task size.
        """
        if not self.is_cut:
            return summaries
        return _repartition_for_window(
            summaries, [*self.group, *extra_keys], self.row_count
        )

    def _with_running(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        if self.parts:
            return self.by_part(
                lambda part: part._with_running(values, aggregate, combine)
            )

        group_window = Window.partitionBy(*self.group)
        within_slice_aggs = {
            f"{name}_before": aggregate(value).over(preceding_window(self.within()))
            for name, value in values.items()
        }
        if not self.is_cut:
            running_aggs = {
                name: combine(lit(None), agg) for name, agg in within_slice_aggs.items()
            }
            for name, value in values.items():
                running_aggs[f"{name}_overall"] = aggregate(value).over(group_window)
            return self.rows.withColumns(running_aggs)

        keys = [*self.group, "slice"]
        cross_slice_aggs = []
        windows = {
            "before": preceding_window(group_window.orderBy("slice")),
            "overall": group_window,
        }
        for name, value in values.items():
            group_agg = aggregate(aggregate(value))
            cross_slice_aggs += [
                group_agg.over(windows[suffix]).alias(f"{name}_{suffix}")
                for suffix in windows
            ]
        joined = self.rows.join(self.rows.groupBy(keys).agg(*cross_slice_aggs), keys)
        return joined.withColumns(
            {name: combine(col(name), agg) for name, agg in within_slice_aggs.items()}
        )


def split_into_slices(
    rows: DataFrame,
    group: Sequence[str] = TICKER_DAY_KEYS,
    order: Sequence[str] = PRINT_ORDER,
) -> SlicedFrame:
    """Select the `group` and numeric `order` columns, in slices of at most `slice_limit` rows.

    An oversized slice is repeatedly split into equal-width ranges on its first non-constant order
    column, so even rows with the same timestamp can be separated. Any slice that is still too
    large contains only duplicates of one row, which are redistributed evenly.
    """
    rows, group_size = rows.select(*group, *order), col("count")
    group_counts = materialize(rows.groupBy(*group).count(), "group-sizes")
    total_rows, max_group_size = group_counts.agg(
        zeroifnull(F.sum(group_size)), zeroifnull(F.max(group_size))
    ).first()
    max_slice_rows = slice_limit(rows.sparkSession, total_rows)
    if max_group_size <= max_slice_rows:
        return _slice_per_group(rows, group, order, total_rows)

    skewed_groups = group_counts.filter(group_size > max_slice_rows)
    (skewed_row_count,) = skewed_groups.agg(F.sum(group_size)).first()
    skewed_keys = broadcast_if_small(skewed_groups.select(*group))
    regular_rows, skewed_rows = (
        rows.join(skewed_keys, list(group), how) for how in ("anti", "semi")
    )
    keys = [*group, "slice"]
    skewed_rows = _split_oversized_slices(
        _with_single_slice(materialize(skewed_rows, "busy-groups")),
        keys,
        order,
        max_slice_rows,
    )
    parts = (
        _slice_per_group(regular_rows, group, order, total_rows - skewed_row_count),
        SlicedFrame(
            _repartition_for_window(skewed_rows, keys, skewed_row_count),
            group,
            order,
            row_count=skewed_row_count,
        ),
    )
    combined = _with_single_slice(regular_rows).unionByName(skewed_rows)
    return SlicedFrame(
        _repartition_for_window(combined, keys, total_rows),
        group,
        order,
        parts=parts,
        row_count=total_rows,
    )


def slice_limit(spark: SparkSession, total_rows: int) -> int:
    """Return the slice row limit: a fraction of the average task size, capped to sort in memory."""
    target_rows = total_rows // (_get_shuffle_partitions(spark) * _SLICES_PER_TASK)
    return min(max(target_rows, _MIN_SLICE_ROWS), _MAX_SLICE_ROWS)


def _repartition_for_window(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition for a window over `keys`, averaging at most `ROWS_PER_TASK` rows per partition.

    Adaptive query execution never splits a window's partitions, and coalesces by compressed size.
    """
    if row_count <= ROWS_PER_TASK:
        return rows
    num_partitions = max(
        ceil(row_count / ROWS_PER_TASK), _get_shuffle_partitions(rows.sparkSession)
    )
    return rows.repartition(num_partitions, *keys)


def _slice_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], row_count: int
) -> SlicedFrame:
    unsplit_rows = _with_single_slice(_repartition_for_window(rows, group, row_count))
    return SlicedFrame(unsplit_rows, group, order, is_cut=False, row_count=row_count)


def _with_single_slice(rows: DataFrame) -> DataFrame:
    return rows.withColumn("slice", array().cast("array<bigint>"))


def _split_oversized_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], max_slice_rows: int
) -> DataFrame:
    while True:
        oversized_slices = materialize(
            _compute_slice_stats(rows, keys, order).filter(
                col("rows") > max_slice_rows
            ),
            "crowded",
        )
        splittable_slices = oversized_slices.filter("low <> high")
        if splittable_slices.isEmpty():
            return (
                rows
                if oversized_slices.isEmpty()
                else _redistribute_duplicates(
                    rows, oversized_slices, keys, max_slice_rows
                )
            )
        rows = _split_by_range(rows, splittable_slices, keys, order)


def _compute_slice_stats(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        count("*").alias("rows"),
        struct(*(F.min(name).alias(name) for name in order)).alias("low"),
        struct(*(F.max(name).alias(name) for name in order)).alias("high"),
    )


def _split_by_range(
    rows: DataFrame,
    oversized_slices: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    low, high = col("low"), col("high")
    scaled_values = (min_max_scale(col(name), low[name], high[name]) for name in order)
    range_index = floor(coalesce(*scaled_values) * PARTS_PER_CUT)
    new_slice_id = concat(
        "slice", when(low.isNotNull(), array(range_index)).otherwise(array())
    )
    joined = rows.join(broadcast_if_small(oversized_slices), list(keys), "left")
    return joined.withColumn("slice", new_slice_id).select(rows.columns)


def _redistribute_duplicates(
    rows: DataFrame,
    oversized_slices: DataFrame,
    keys: Sequence[str],
    max_slice_rows: int,
) -> DataFrame:
    """Regenerate oversized slices of identical rows as smaller slices, preserving the row count.

    Random salting would also spread the rows, but could give a different result on each read.
    """
    chunk_offset = explode(sequence(lit(0), col("rows") - 1, lit(max_slice_rows)))
    chunk_size = least(lit(max_slice_rows), col("rows") - col("dealt"))
    duplicates = (
        oversized_slices.select(*keys, "low.*", "rows", chunk_offset.alias("dealt"))
        .repartition(_get_shuffle_partitions(rows.sparkSession), *keys, "dealt")
        .withColumn("slice", concat("slice", array("dealt")))
        .withColumn("copy", explode(sequence(lit(1), chunk_size)))
    )
    unaffected_rows = rows.join(
        broadcast_if_small(oversized_slices), list(keys), "anti"
    )
    return unaffected_rows.unionByName(duplicates.select(rows.columns))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
