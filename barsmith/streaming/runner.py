"""Run streaming jobs with exactly-once semantics.

Trades can arrive weeks late and backfills run in reverse chronological order, so any watermark
would drop rows, and without one Spark's state store would grow unbounded. These jobs keep state in
stored tables instead, where a batch only touches the partitions its trades belong to. Each batch's
changes are committed atomically with its batch ID, so a replayed batch is detected and skipped.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barsmith.operators.flags import flag_trades
from barsmith.plans.bar_tables import get_active_rules
from barsmith.plans.compaction import compact
from barsmith.sources.datasets import SCHEMAS
from barsmith.storage.store import Store, Table, Transaction

# The columns needed to order and aggregate trades by ticker and day.
PRINT_COLUMNS = ("ticker", "day", "time_ns", "sequence_number", "price", "size")

# By default, Spark ignores files modified more than a week before the newest file.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_trade_stream(store: Store, path: str, **options: str) -> DataFrame:
    """Stream trades from a Parquet directory and flag them using the store's active rules."""
    reader = store.spark.readStream.schema(SCHEMAS["trades"]).options(
        **(FILE_SOURCE_OPTIONS | options)
    )
    return flag_trades(reader.parquet(path), get_active_rules(store))


@dataclass(frozen=True)
class StreamJob:
    """A named streaming job that applies `update` to stored tables for each micro-batch.

    Spark cannot prune source columns through `foreachBatch`, so `reads` lists the required ones.
    Every `max_fragments` batches, partitions of the `appends_to` tables with at least that many
    fragments are compacted.
    """

    name: str
    update: Callable[[Transaction, DataFrame], None]
    reads: Sequence[str] = ("*",)
    appends_to: Sequence[Table] = ()
    max_fragments: int = 32

    def start(
        self, store: Store, source: DataFrame, **trigger: str | bool
    ) -> StreamingQuery:
        """Start or resume the job with the given `trigger` options, such as `availableNow=True`.

        The checkpoint is kept inside the store because batch IDs are specific to a checkpoint. A
        store with batches committed under a different checkpoint is rejected, since there is no
        way to determine which input it has already processed.
        """
        self._last_batch(store)
        checkpoint = f"{store.root}/{self._checkpoint}"
        writer = source.select(*self.reads).writeStream.option(
            "checkpointLocation", checkpoint
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.foreachBatch(
            lambda batch, batch_id: self.apply(store, batch, batch_id)
        ).start()

    def apply(self, store: Store, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch, unless it is a replay of the last committed batch."""
        last_batch_id = self._last_batch(store)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"{self.name}: the store is at batch {last_batch_id}, the stream at {batch_id}"
            )
        if batch_id > last_batch_id:
            with store.transaction() as txn:
                self.update(txn, batch)
                txn.note(
                    self.name, {"stream": self._stream_id(store), "batch": batch_id}
                )
        if (batch_id + 1) % self.max_fragments == 0:
            compact(store, self.appends_to, self.max_fragments)

    @property
    def _checkpoint(self) -> str:
        return f"_jobs/{self.name}"

    def _stream_id(self, store: Store) -> str | None:
        """Return the streaming query ID from the checkpoint metadata, if it exists."""
        path = f"{self._checkpoint}/metadata"
        return (
            json.loads(store.folder.read_text(path))["id"]
            if store.folder.exists(path)
            else None
        )

    def _last_batch(self, store: Store) -> int:
        progress = store.noted(self.name)
        if progress and progress["stream"] != self._stream_id(store):
            raise RuntimeError(
                f"{self.name}: {self._checkpoint} is not this store's checkpoint"
            )
        return progress["batch"] if progress else -1
