"""Deduplicate a trade stream, even when duplicates arrive weeks later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barsmith.functions import clock
from barsmith.operators.small import broadcast_if_small
from barsmith.storage.store import Store, Table, Transaction
from barsmith.streaming.runner import StreamJob
from barsmith.streaming.state import read_within_batch_bounds

DEDUPE_KEYS = ("ticker", "time_ns", "sequence_number", "price", "size", "correction")

UNIQUE_TRADES = Table(
    "unique_trades",
    columns="""
        ticker string, time_ns bigint, sequence_number bigint, price double, size bigint,
        correction smallint, day date""",
    sort_by=("ticker", "time_ns"),
    partition_by="day",
)


def append_unseen(txn: Transaction, trades: DataFrame) -> None:
    """Append the trades that are not already in the output table.

    Duplicates share a ticker and timestamp, so only the batch's ticker and time ranges are read
    from the table, and only rows in minutes present in the batch are shuffled.
    """
    minute = clock.floor_to_minute(col("time_ns"))
    batch_minutes = broadcast_if_small(trades.select(minute.alias("minute")).distinct())
    candidates = read_within_batch_bounds(txn.store, UNIQUE_TRADES, trades)
    existing = candidates.join(batch_minutes, minute == col("minute"), "semi")
    incoming = trades.select(*DEDUPE_KEYS, "day").fillna(0, "correction").distinct()
    txn.append(UNIQUE_TRADES, incoming.join(existing, incoming.columns, "anti"))


DEDUPE_JOB = StreamJob(
    "dedupe", append_unseen, reads=(*DEDUPE_KEYS, "day"), appends_to=[UNIQUE_TRADES]
)


def read_unique_trades(store: Store) -> DataFrame:
    return store.read(UNIQUE_TRADES).select(*DEDUPE_KEYS)
