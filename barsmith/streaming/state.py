"""Read only the stored state that a micro-batch can affect."""

from __future__ import annotations

import datetime as dt
import operator
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from barsmith.operators.small import split_evenly
from barsmith.storage.store import NULL_PARTITION, Store, Table, StagedWrite

_MAX_RANGES = 32
_SHORTEST_DAY = dt.timedelta(hours=23)


def find_overlapping_days(write: StagedWrite, max_gap: dt.timedelta) -> list[dt.date]:
    """Return the days in a staged write whose rows may be within `max_gap` of existing rows."""
    stored_days = write.store.partitions(write.table)
    margin_days = ceil(max_gap / _SHORTEST_DAY)
    days = sorted(map(dt.date.fromisoformat, write.partitions() - {NULL_PARTITION}))
    offsets = [dt.timedelta(offset) for offset in range(-margin_days, margin_days + 1)]
    return [
        day
        for day in days
        if any(str(day + offset) in stored_days for offset in offsets)
    ]


def read_within_batch_bounds(store: Store, table: Table, batch: DataFrame) -> DataFrame:
    """Read a day-partitioned table's unmerged rows within the batch's days and key bounds.

    The bounds apply to the first two sort columns, ticker and time, which `batch` must contain along
    with `day`. They are pushed down to the scan to skip files and row groups outside them.
    """
    ticker, time = map(col, table.sort_by[:2])
    is_timestamp = table.schema[table.sort_by[1]].dataType.typeName() == "timestamp"
    epoch_time, from_epoch = (
        (unix_micros(time), timestamp_micros) if is_timestamp else (time, lit)
    )
    bound_exprs = (F.min(ticker), F.max(ticker), F.min(epoch_time), F.max(epoch_time))
    daily_bounds = sorted(batch.groupBy("day").agg(*bound_exprs).collect())

    predicates = [lit(False)]
    for chunk in split_evenly(daily_bounds, _MAX_RANGES):
        _, min_tickers, max_tickers, min_times, max_times = zip(*chunk)
        in_time_range = time.between(
            from_epoch(lit(min(min_times))), from_epoch(lit(max(max_times)))
        )
        predicates.append(
            ticker.between(min(min_tickers), max(max_tickers)) & in_time_range
        )
    return store.read_unmerged(table, [row.day for row in daily_bounds]).filter(
        reduce(operator.or_, predicates)
    )
