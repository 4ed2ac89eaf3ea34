"""The ticker master table: each symbol's latest attributes, upserted from snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from barsmith.listings.snapshots import IDENTITY_COLUMNS, merge_snapshots
from barsmith.operators.small import collect_distinct_periods, split_evenly
from barsmith.storage.store import Store, Table

ATTRIBUTES = (*IDENTITY_COLUMNS, "sic_code", "share_class_shares_outstanding")

TICKER_MASTER = Table(
    "ticker_master",
    columns=f"""
        ticker string, first_seen date, last_seen date,
        {", ".join(f"{name} string" for name in IDENTITY_COLUMNS)},
        sic_code int, share_class_shares_outstanding double""",
    sort_by=("ticker",),
)


def upsert(store: Store, tickers: DataFrame, batch_id: str) -> None:
    """Upsert complete daily snapshots into the master, unless `batch_id` is already committed.

    The merge uses only min and max aggregates, so it is idempotent and independent of batch order.
    """
    idempotency_key = f"ticker-master:{batch_id}"
    with store.transaction() as txn:
        if store.noted(idempotency_key):
            return
        seen_date_cols = dict.fromkeys(
            ("first_seen", "last_seen"), col("snapshot_date")
        )
        updates = TICKER_MASTER.conform(
            merge_snapshots(tickers, *ATTRIBUTES).withColumns(seen_date_cols)
        )
        merged = (
            updates.unionByName(store.read(TICKER_MASTER))
            .groupBy("ticker")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max(struct("last_seen", *ATTRIBUTES)).alias("latest"),
            )
        )
        txn.replace(TICKER_MASTER, merged.select("ticker", "first_seen", "latest.*"))
        txn.note(idempotency_key)


def backfill(store: Store, tickers: DataFrame, num_batches: int = 3) -> None:
    """Upsert historical snapshots newest first, so that current attributes are available early.

    A restarted run skips batches that are already committed.
    """
    for dates in reversed(
        split_evenly(collect_distinct_periods(tickers, "snapshot_date"), num_batches)
    ):
        in_batch = col("snapshot_date").between(dates[0], dates[-1])
        upsert(store, tickers.filter(in_batch), f"{dates[0]}..{dates[-1]}/{len(dates)}")


def read_ticker_master(store: Store) -> DataFrame:
    """Read the ticker master, flagging symbols in the latest snapshot as `active`."""
    master = store.read(TICKER_MASTER)
    latest_date = master.select(F.max("last_seen")).scalar()
    return master.withColumn("active", col("last_seen") == latest_date)
