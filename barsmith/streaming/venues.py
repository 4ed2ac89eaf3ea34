"""Enrich a stream of trades using a periodically reloaded venue dictionary."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from barsmith.functions.labels import VENUES, Enumeration
from barsmith.sources import exchanges
from barsmith.sources.datasets import SCHEMAS
from barsmith.storage import tables
from barsmith.storage.store import Store, Table, Transaction
from barsmith.streaming.runner import StreamJob

log = logging.getLogger(__name__)

RELOAD_SECONDS = 300

LABELLED_TRADES = Table(
    "labelled_trades",
    columns=f"""
        {SCHEMAS["trades"]}, {", ".join(f"{name} string" for name in exchanges.ATTRIBUTES)},
        trf_name string, day date""",
    sort_by=("ticker", "time_ns"),
    partition_by="day",
)


class VenueDictionary:
    """A persisted venue lookup table, rebuilt from CSV once it is older than `reload_seconds`.

    The stored copy is used between reloads, so changes to the CSV take effect only at the next
    reload. If the CSV is missing or malformed, the last valid dictionary is used and the next
    batch retries the reload.
    """

    def __init__(
        self,
        csv_path: str,
        venues: Enumeration = VENUES,
        reload_seconds: float = RELOAD_SECONDS,
        now: Callable[[], float] = time.monotonic,
    ):
        self._csv_path = csv_path
        self._venues = venues
        self._reload_seconds = reload_seconds
        self._now = now
        self._loaded_at = -math.inf

    def current(self, txn: Transaction) -> DataFrame:
        """Return the dictionary for a batch. A reload is committed in the batch's transaction."""
        store = txn.store
        is_stored = store.has(tables.EXCHANGES)
        if is_stored and self._now() - self._loaded_at < self._reload_seconds:
            return store.read(tables.EXCHANGES)
        try:
            exchanges_df = exchanges.read_exchange_csv(store.spark, self._csv_path)
            reloaded_df = txn.stage(
                exchanges.build_dictionary(exchanges_df, self._venues)
            )
        except PySparkException as error:
            if not is_stored:
                raise
            log.warning("keeping the last venue dictionary: %s", error.getCondition())
            return store.read(tables.EXCHANGES)
        txn.replace(tables.EXCHANGES, reloaded_df)
        self._loaded_at = self._now()
        return reloaded_df


def build_labelling_job(dictionary: VenueDictionary) -> StreamJob:
    """Build a job that appends trades with their venue attributes as of processing time.

    Reloading the dictionary does not relabel existing rows.
    """

    def label_batch(txn: Transaction, trades: DataFrame) -> None:
        txn.append(
            LABELLED_TRADES, exchanges.with_venue(trades, dictionary.current(txn))
        )

    return StreamJob("venue-labels", label_batch, appends_to=[LABELLED_TRADES])


def aggregate_labelled_trades(store: Store, period: Column) -> DataFrame:
    """Aggregate trade count and volume by `period`, venue and assigned venue name."""
    grouped = store.read(LABELLED_TRADES).groupBy(period, "exchange", "name")
    return grouped.agg(count("*").alias("trade_count"), F.sum("size").alias("volume"))
