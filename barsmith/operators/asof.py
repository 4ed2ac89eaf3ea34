"""As-of joins: match each row to the latest event at or before its timestamp.

Rows and events are unioned and sorted, and the last event is forward-filled. This costs a sort and
avoids generating row-event pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, lit, struct, when

from barsmith.operators import slices


def asof_join(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add the value columns of the latest event with the same `keys`, or nulls if there is none.

    `events` must be unique on `keys` and `time_col`. Each join key is sorted in a single task, so
    this suits series whose length is bounded by the calendar, such as a ticker's daily bars.
    """
    packed = events.select(
        *keys, time_col, struct(*_value_columns(events, keys, time_col)).alias("event")
    )
    window = slices.cumulative_window(
        Window.partitionBy(*keys).orderBy(time_col, "is_row")
    )
    latest_event = last("event", ignorenulls=True).over(window)
    matched = _union_rows_and_events(rows, packed).withColumn("event", latest_event)
    return matched.filter("is_row = 1").select(*rows.columns, "event.*")


def sliced_asof_join(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Like `asof_join`, but for series of any length. All columns except `keys` must be numeric.

    Timestamp ties are broken by taking the event with the greatest value columns.
    """
    event_cols = _value_columns(events, keys, time_col)
    sort_cols = [time_col, "is_row", *event_cols, *_value_columns(rows, keys, time_col)]
    event = when(col("is_row") == 0, struct(time_col, *event_cols))
    matched = slices.split_into_slices(
        _union_rows_and_events(rows, events), keys, sort_cols
    ).with_maxima(event=event)
    matched_cols = (f"event_before.{name}" for name in event_cols)
    return matched.filter("is_row = 1").select(*rows.columns, *matched_cols)


def _value_columns(df: DataFrame, keys: Sequence[str], time_col: str) -> list[str]:
    return [name for name in df.columns if name not in (*keys, time_col)]


def _union_rows_and_events(rows: DataFrame, events: DataFrame) -> DataFrame:
    tagged_events = events.withColumn("is_row", lit(0))
    return rows.withColumn("is_row", lit(1)).unionByName(
        tagged_events, allowMissingColumns=True
    )
