"""Exponential moving averages (EMAs) over series of any length.

Each value x updates the average e to `decay * e + (1 - decay) * x`. The recurrence is linear, so
the EMA at row k of a slice equals `decay ** k` times the EMA before the slice, plus a term that
depends only on the slice. Windows compute that term for all slices in parallel, and only one value
per slice is propagated through the series.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    floor,
    inline,
    lit,
    max_by,
    min_by,
    pandas_udf,
    row_number,
    sort_array,
    struct,
)

from barsmith.operators.slices import cumulative_window
from barsmith.workspace import materialize, register_pickle_by_value

# Lower bounds for the weight of a slice's first row at the end of the slice, and for the decay
# (used in place of 0).
_LEAST_WEIGHT, _LEAST_DECAY = 1e-200, 1e-50


class ExponentialAverage(NamedTuple):
    """An EMA of `column`, where `decay` is the weight of the previous average at each row."""

    column: str
    decay: float


def with_exponential_averages(
    df: DataFrame,
    series_key: str,
    slice_by: str,
    order_by: str,
    averages: Mapping[str, ExponentialAverage],
) -> DataFrame:
    """Add an EMA column per entry of `averages`, seeded with the first value of each series.

    `slice_by` must be non-decreasing in `order_by`. Slices are split further, into shorter ones for
    faster decays, so that `decay ** -length` cannot overflow a double.
    """
    averages = {
        name: ExponentialAverage(column, max(decay, _LEAST_DECAY))
        for name, (column, decay) in averages.items()
    }
    max_slice_rows = min(
        int(math.log(_LEAST_WEIGHT, decay)) for _, decay in averages.values()
    )
    row_index = (
        row_number().over(Window.partitionBy(series_key, slice_by).orderBy(order_by))
        - 1
    )
    slice_window = Window.partitionBy(series_key, slice_by, "_run").orderBy("step")
    step = col("step")
    partial_emas = {
        name: F.sum(col(column) * F.pow(lit(decay), -step)).over(
            cumulative_window(slice_window)
        )
        * (F.pow(lit(decay), step) * (1 - decay))
        for name, (column, decay) in averages.items()
    }
    numbered = df.withColumns(
        {
            "_run": floor(row_index / max_slice_rows),
            "step": row_index % max_slice_rows + 1,
        }
    )
    partials = materialize(numbered.withColumns(partial_emas), "averages")
    partials = partials.withColumn("_run", struct(slice_by, "_run"))

    final_emas = {
        name: col(name) + F.pow(lit(average.decay), step) * col("start")[index]
        for index, (name, average) in enumerate(averages.items())
    }
    initial_values = _compute_slice_initial_values(
        partials, series_key, "_run", averages
    )
    return (
        partials.join(initial_values, [series_key, "_run"])
        .withColumns(final_emas)
        .drop("_run", "step", "start")
    )


def _compute_slice_initial_values(
    partials: DataFrame,
    series_key: str,
    slice_by: str,
    averages: Mapping[str, ExponentialAverage],
) -> DataFrame:
    """Return each slice's initial EMA values in the array column `start`."""
    register_pickle_by_value(__name__)
    decays = np.array([average.decay for average in averages.values()])

    @pandas_udf("array<array<double>>")
    def propagate_udf(
        lengths: pd.Series, seeds: pd.Series, end_values: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                _propagate_initial_values(decays, *args)
                for args in zip(lengths, seeds, end_values)
            ]
        )

    first_values = array(
        *(min_by(average.column, "step") for average in averages.values())
    )
    summaries = partials.groupBy(series_key, slice_by).agg(
        F.max("step").alias("length"),
        first_values.alias("first"),
        array(*(max_by(name, "step") for name in averages)).alias("end"),
    )
    sorted_slices = sort_array(collect_list(struct(slice_by, "length", "first", "end")))
    slices_by_series = summaries.groupBy(series_key).agg(sorted_slices.alias("slices"))
    initial_values = slices_by_series.select(
        series_key,
        col(f"slices.{slice_by}").alias(slice_by),
        propagate_udf("slices.length", col("slices")[0]["first"], "slices.end").alias(
            "start"
        ),
    )
    return initial_values.select(series_key, inline(arrays_zip(slice_by, "start")))


def _propagate_initial_values(
    decays: np.ndarray, lengths: np.ndarray, seed: np.ndarray, end_values: np.ndarray
) -> list[np.ndarray]:
    initial_values = [seed]
    for length, end_value in zip(lengths[:-1], end_values):
        initial_values.append(decays**length * initial_values[-1] + end_value)
    return initial_values
