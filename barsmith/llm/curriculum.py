"""Mix sources to target weights that change over the course of training.

A source's schedule defines its token sampling rate over time, and its integral is the source's
cumulative demand. Each source's documents are shuffled deterministically, in the same order every
epoch. Inverting the cumulative demand at a document's offset gives its training position, and
sorting by that position interleaves all sources. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    element_at,
    explode_outer,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from barsmith.functions.numbers import sum_if
from barsmith.llm.numbering import with_row_number
from barsmith.operators.slices import cumulative_window
from barsmith.workspace import materialize

_PLAN_COLUMNS = ("source_size", "target", "positions")


class SamplingSchedule(NamedTuple):
    """A source's overall `weight` and the `shape` of its sampling rate during training.

    The shape gives relative rates at two or more evenly spaced knots from start to end, with linear
    interpolation: (1, 1) is constant, and (0, 0, 1) ramps up from the halfway point.
    """

    weight: float
    shape: tuple[float, ...] = (1.0, 1.0)


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[SamplingSchedule]
) -> DataFrame:
    """Assign schedules round-robin to sources in code point order, with the null source last."""
    for weight, shape in schedules:
        if weight < 0 or len(shape) < 2 or min(shape) < 0 or not any(shape):
            raise ValueError(
                "a schedule needs two rates or more, not all 0, and nothing negative"
            )
    schedule_structs = [
        struct(
            lit(float(weight)).alias("weight"),
            lit(list(map(float, shape))).alias("shape"),
        )
        for weight, shape in schedules
    ]
    sources = documents.select(isnull("source").alias("is_null"), "source").distinct()
    numbered_sources = with_row_number(sources, "turn", "is_null", "source")
    schedule = array(*schedule_structs)[
        (col("turn") % len(schedule_structs)).cast("int")
    ]
    return numbered_sources.select("source", schedule.alias("schedule")).select(
        "source", "schedule.*"
    )


def plan_curriculum(
    documents: DataFrame,
    schedules: DataFrame,
    size: Column,
    budget_fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document is sampled. `schedules` has one row per source.

    The budget, `budget_fraction` of the total size, is allocated to sources by weight. Targets are
    capped at `max_epochs` times the source size, and the excess is redistributed. Documents are not
    split, so a source misses its target by at most half a document. Every row is returned, with:

    - `source_size` and `target`: its source's total and target sizes, in the unit of `size`.
    - `positions`: the training positions, from 0 to 1, at which it is sampled. May be empty.

    Existing columns with these names are replaced. Null is a valid source, and a source without a
    schedule has weight 0. Null sizes count as 0, and documents of size 0 are never sampled.
    Duplicate rows are separate documents, and empty input gives empty output. Results do not depend
    on the input's partitioning.
    """
    # Bucket by hash range so that a large source's running total is spread across many tasks.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    doc_hash = xxhash64(lit(seed), "doc_id")
    bucketed = documents.drop(*_PLAN_COLUMNS).select(
        struct("*").alias("row"),
        struct("source").alias("queue"),
        shiftright(doc_hash, 62 - num_partitions.bit_length()).alias("stretch"),
        doc_hash.alias("draw"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    bucket_sizes = bucketed.groupBy("queue", "stretch").agg(F.sum("size").alias("size"))
    bucket_sizes = materialize(bucket_sizes, "queue-stretches")
    demand = _compute_source_demand(
        bucket_sizes, schedules, budget_fraction, max_epochs
    )
    start_offset = _exclusive_cumulative_size(
        Window.partitionBy("queue").orderBy("stretch")
    ).alias("ahead")
    bucket_offsets = bucket_sizes.select("queue", "stretch", start_offset).join(
        demand, "queue"
    )
    bucket_offsets = materialize(bucket_offsets, "queue-starts")

    bucket_window = Window.partitionBy("queue", "stretch").orderBy("draw", "size")
    midpoint = (
        col("ahead") + _exclusive_cumulative_size(bucket_window) + col("size") / 2
    )
    with_midpoints = bucketed.join(bucket_offsets, ["queue", "stretch"]).withColumn(
        "middle", midpoint
    )

    epochs = sequence(lit(0), lit(max_epochs - 1))
    offsets = transform(
        epochs, lambda epoch: epoch * col("source_size") + col("middle")
    )
    sampled_offsets = F.filter(
        offsets, lambda offset: (offset <= col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled_offsets, lambda offset: _inverse_demand_cdf(offset / col("target"))
    )
    return with_midpoints.select(
        "row.*", "source_size", "target", positions.alias("positions")
    )


def expand_to_training_order(plan: DataFrame) -> DataFrame:
    """Explode the plan into one row per document sample, globally sorted by `position`."""
    samples = plan.withColumn("position", explode_outer("positions")).drop(
        *_PLAN_COLUMNS
    )
    return samples.filter(col("position").isNotNull()).orderBy("position", "doc_id")


def _exclusive_cumulative_size(window: WindowSpec) -> Column:
    return F.sum("size").over(cumulative_window(window)) - col("size")


def _compute_source_demand(
    bucket_sizes: DataFrame,
    schedules: DataFrame,
    budget_fraction: float,
    max_epochs: int,
) -> DataFrame:
    """Return each source's size, target, shape, and the `area` under the shape up to each knot."""
    source_schedules = schedules.select(
        struct("source").alias("queue"), "weight", "shape"
    )
    sources = (
        bucket_sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(source_schedules, "queue", "left")
        .fillna(0.0, "weight")
        .withColumn("cap", max_epochs * col("source_size"))
    )
    sources = materialize(sources, "source-sizes")
    allocation = _solve_size_per_weight(sources, budget_fraction) * col("weight")

    shape = col("shape")
    area = aggregate(
        sequence(lit(1), F.size(shape) - 1),
        lit([0.0]).cast("array<double>"),
        lambda acc, i: array_append(acc, acc[i - 1] + (shape[i - 1] + shape[i]) / 2),
    )
    target = least(col("cap").cast("double"), allocation).alias("target")
    return sources.select("queue", "source_size", target, "shape", area.alias("area"))


def _solve_size_per_weight(sources: DataFrame, budget_fraction: float) -> float:
    """Find the size per unit of weight that exhausts the budget, subject to per-source caps."""
    size_per_weight = 0.0
    while True:
        is_capped = col("cap") <= size_per_weight * col("weight")
        remaining_budget = budget_fraction * F.sum("source_size") - sum_if(
            is_capped, "cap"
        )
        (next_estimate,) = sources.agg(
            try_divide(remaining_budget, sum_if(~is_capped, "weight"))
        ).first()
        if next_estimate is None or next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate


def _inverse_demand_cdf(fraction: Column) -> Column:
    """Return the training position at which cumulative demand reaches `fraction` of the total.

    The rate is linear between knots, so cumulative demand is quadratic and is inverted exactly.
    """
    shape, area = col("shape"), col("area")
    target_area = fraction * element_at(area, -1)
    knot = F.size(F.filter(area, lambda knot_area: knot_area < target_area)) - 1
    remaining_area = target_area - area[knot]
    rate = shape[knot]
    slope = shape[knot + 1] - shape[knot]
    final_rate = sqrt(greatest(rate * rate + 2 * slope * remaining_area, lit(0.0)))
    return (knot + 2 * remaining_area / (rate + final_rate)) / (F.size(shape) - 1)
