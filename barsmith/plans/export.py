"""Exports of stored bars for clients."""

from __future__ import annotations

import math
import zlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, crc32, lit, pmod

from barsmith.operators import bars
from barsmith.operators.export import NUMBER_COLUMNS, format_for_export
from barsmith.storage import tables
from barsmith.storage.store import Store, Table

BARS_PER_BUCKET = 250_000

_BUCKETS_KEY = "export-buckets"

# JSON Lines, partitioned by ticker hash, e.g. `bucket=17-of-64`. Partitioning by ticker would cause
# collisions on case-insensitive file systems and create a directory for every small ticker.
BAR_EXPORT = Table(
    "bar_export",
    columns=f"""
        ticker string, {", ".join(f"{name} string" for name in NUMBER_COLUMNS)},
        time_ms bigint, n bigint, bucket string""",
    sort_by=("ticker", "time_ms"),
    partition_by="bucket",
    format="json",
)


def read_formatted_bars(
    store: Store, ticker: str, table: Table = tables.CONSOLIDATED_MINUTE_BARS
) -> DataFrame:
    """Return one ticker's bars with valid prices from any bar table, in the client format."""
    return format_for_export(
        store.read(table)
        .filter(col("ticker") == ticker)
        .filter(bars.has_valid_prices())
    )


def export_all(
    store: Store,
    table: Table = tables.MINUTE_BARS,
    bars_per_bucket: int = BARS_PER_BUCKET,
) -> None:
    """Overwrite the export with all tickers' bars as text, bucketed by ticker and time-ordered."""
    bars_df = store.read(table)
    num_buckets = max(1, math.ceil(bars_df.count() / bars_per_bucket))
    bucket_id = pmod(crc32(col("ticker").cast("binary")), lit(num_buckets))
    bucket = concat(bucket_id.cast("string"), lit(f"-of-{num_buckets}"))
    export_df = format_for_export(
        bars_df.filter(bars.has_valid_prices()), "ticker"
    ).withColumn("bucket", bucket)
    with store.transaction() as txn:
        txn.replace(BAR_EXPORT, export_df, clustered=True)
        txn.note(_BUCKETS_KEY, num_buckets)


def read_export(store: Store, ticker: str | None = None) -> DataFrame:
    """Read the full export, or a single ticker by scanning only its bucket."""
    if ticker is None:
        return store.read(BAR_EXPORT).drop("bucket")
    num_buckets = store.noted(_BUCKETS_KEY, 1)
    bucket = f"{zlib.crc32(ticker.encode()) % num_buckets}-of-{num_buckets}"
    return (
        store.read(BAR_EXPORT, [bucket]).filter(col("ticker") == ticker).drop("bucket")
    )
