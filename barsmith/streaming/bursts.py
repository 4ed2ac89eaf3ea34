"""Sessionize each ticker's trades into bursts separated by an inactivity gap.

Time buckets are no longer than the gap, so all trades in a bucket belong to one burst and can be
pre-aggregated before the shuffle. The number of buckets per day is fixed, regardless of trade
volume. Each batch appends partial bursts, split at midnight. Intervals that overlap or fall within
the gap are merged on read, which allows a late trade to connect two bursts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from barsmith.functions import clock
from barsmith.functions.numbers import floor_div
from barsmith.operators.slices import preceding_window, cumulative_window
from barsmith.storage.store import Store, Table, Transaction
from barsmith.streaming.runner import PRINT_COLUMNS, StreamJob


@dataclass(frozen=True)
class BurstSessionizer:
    """Splits trades into bursts at gaps over `pause_seconds`, using microsecond precision."""

    pause_seconds: int = 30

    @property
    def table(self) -> Table:
        return Table(
            f"burst_pieces_{self.pause_seconds}s",
            columns="""
                ticker string, start_ns bigint, end_ns bigint, high double, low double,
                volume bigint, count bigint, day date""",
            sort_by=("ticker", "start_ns"),
            partition_by="day",
            merge=partial(self._join, within=["ticker", "day"]),
        )

    @property
    def job(self) -> StreamJob:
        name = f"bursts-{self.pause_seconds}s"
        input_columns = (*PRINT_COLUMNS, "update_intraday")
        return StreamJob(
            name, self._append_pieces, input_columns, appends_to=[self.table]
        )

    def read(self, store: Store) -> DataFrame:
        """Return one row per burst. Only intervals near midnight are compared across days."""
        intervals = store.read(self.table)
        margin_ns = (self.pause_seconds + 1) * clock.SECOND_NS
        first_day = clock.day_of_ns(col("start_ns") - margin_ns)
        is_near_midnight = first_day != clock.day_of_ns(col("end_ns") + margin_ns)
        boundary_bursts = self._join(
            intervals.filter(is_near_midnight), within=["ticker"]
        )
        return (
            intervals.filter(~is_near_midnight).drop("day").unionByName(boundary_bursts)
        )

    def _append_pieces(self, txn: Transaction, trades: DataFrame) -> None:
        trade_intervals = trades.filter("update_intraday").select(
            "ticker",
            "day",
            floor_div(col("time_ns"), self.pause_seconds * clock.SECOND_NS).alias(
                "cell"
            ),
            *(col("time_ns").alias(name) for name in ("start_ns", "end_ns")),
            *(col("price").alias(name) for name in ("high", "low")),
            col("size").alias("volume"),
            lit(1).alias("count"),
        )
        buckets = _merge_intervals(trade_intervals, ["ticker", "day", "cell"])
        txn.append(self.table, self._join(buckets, within=["ticker", "day"]))

    def _join(self, intervals: DataFrame, within: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*within).orderBy("start_ns", "end_ns")
        gap_micros = _nanos_to_micros(col("start_ns")) - _nanos_to_micros(
            F.max("end_ns").over(preceding_window(window))
        )
        burst_start = when(gap_micros > self.pause_seconds * 1_000_000, col("start_ns"))
        with_starts = intervals.withColumn("opening", burst_start)
        sessionized = with_starts.withColumn(
            "burst", F.max("opening").over(cumulative_window(window))
        )
        return _merge_intervals(sessionized, [*within, "burst"]).drop("burst")


def _merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return intervals.groupBy(*keys).agg(
        F.min("start_ns").alias("start_ns"),
        F.max("end_ns").alias("end_ns"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("count").alias("count"),
    )


def _nanos_to_micros(time_ns: Column) -> Column:
    return floor_div(time_ns, 1000)
