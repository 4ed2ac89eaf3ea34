"""Ticker history, listing changes and issuer groups derived from daily snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, nullif, struct, when

from barsmith.operators.components import group_tickers
from barsmith.operators.slices import cumulative_window
from barsmith.operators.small import broadcast_if_small
from barsmith.storage.store import Table
from barsmith.workspace import materialize

IDENTITY_COLUMNS = ("name", "primary_exchange", "type", "cik", "composite_figi")

TICKER_HISTORY = Table(
    "ticker_history",
    columns=f"""
        ticker string, valid_from date, valid_to date,
        {", ".join(f"{name} string" for name in IDENTITY_COLUMNS)}, snapshots bigint""",
    sort_by=("ticker", "valid_from"),
)


def merge_snapshots(tickers: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate to one row per ticker and date, taking the maximum of each of `columns`.

    The input may have duplicate or conflicting rows for a date. Empty strings become null.
    """
    dtypes = dict(tickers.dtypes)
    max_exprs = [
        (
            nullif(F.max(name), lit("")) if dtypes[name] == "string" else F.max(name)
        ).alias(name)
        for name in columns
    ]
    return tickers.groupBy("ticker", "snapshot_date").agg(*max_exprs)


def build_identity_history(tickers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ticker's identity columns from its snapshots."""
    snapshot_window = Window.partitionBy("ticker").orderBy("snapshot_date")
    identity = struct(*IDENTITY_COLUMNS)
    has_changed = ~identity.eqNullSafe(lag(identity).over(snapshot_window))
    periods = (
        merge_snapshots(tickers, *IDENTITY_COLUMNS)
        .withColumn("changed_on", when(has_changed, col("snapshot_date")))
        .withColumn(
            "valid_from", F.max("changed_on").over(cumulative_window(snapshot_window))
        )
        .groupBy("ticker", "valid_from", *IDENTITY_COLUMNS)
        .agg(count("*").alias("snapshots"))
    )
    period_window = Window.partitionBy("ticker").orderBy("valid_from")
    return periods.withColumn("valid_to", lead("valid_from").over(period_window))


def detect_listing_changes(tickers: DataFrame) -> DataFrame:
    """Return the tickers `added` or `removed` since the previous snapshot date.

    `other_ticker` indicates a ticker change: the same security had the opposite event that day.
    """
    events = materialize(_build_listing_events(tickers), "listing-events")
    join_keys = ["snapshot_date", "composite_figi"]
    min_tickers = events.groupBy(*join_keys, "event").agg(
        F.min("ticker").alias("other_ticker")
    )
    opposite_event = when(col("event") == "added", "removed").otherwise("added")
    paired_events = events.join(
        min_tickers.withColumn("event", opposite_event), [*join_keys, "event"], "left"
    )
    return paired_events.select(*events.columns, "other_ticker")


def find_issuer_groups(tickers: DataFrame) -> DataFrame:
    """Group tickers into connected components by shared CIK or composite FIGI."""
    identifiers = tickers.unpivot(
        "ticker", ["cik", "composite_figi"], "kind", "identifier"
    )
    valid_ids = materialize(
        identifiers.filter("identifier <> ''").distinct(), "identifiers"
    )
    # A star graph per identifier connects all its tickers with only one edge per ticker.
    hubs = valid_ids.groupBy("kind", "identifier").agg(F.min("ticker").alias("hub"))
    edges = (
        valid_ids.join(hubs, ["kind", "identifier"])
        .select("ticker", "hub")
        .toDF("a", "b")
    )
    return group_tickers(tickers.select("ticker").distinct(), edges)


def _build_listing_events(tickers: DataFrame) -> DataFrame:
    # The calendar has one row per date, so its window needs no partitioning.
    calendar_window = Window.orderBy("snapshot_date")
    calendar = (
        tickers.select("snapshot_date")
        .distinct()
        .withColumn("date_before", lag("snapshot_date").over(calendar_window))
        .withColumn("date_after", lead("snapshot_date").over(calendar_window))
    )
    ticker_window = Window.partitionBy("ticker").orderBy("snapshot_date")
    snapshots = (
        merge_snapshots(tickers, "name", "composite_figi")
        .withColumn("seen_before", lag("snapshot_date").over(ticker_window))
        .withColumn("seen_after", lead("snapshot_date").over(ticker_window))
        .join(broadcast_if_small(calendar), "snapshot_date")
    )

    def is_absent(direction: str) -> Column:
        adjacent_date = col(f"date_{direction}")
        return adjacent_date.isNotNull() & ~adjacent_date.eqNullSafe(
            col(f"seen_{direction}")
        )

    event_dates = snapshots.select(
        "ticker",
        "name",
        "composite_figi",
        when(is_absent("before"), col("snapshot_date")).alias("added"),
        when(is_absent("after"), col("date_after")).alias("removed"),
    )
    return (
        event_dates.unpivot(
            event_dates.columns[:3], ["added", "removed"], "event", "snapshot_date"
        )
        .filter("snapshot_date IS NOT NULL")
        .select("snapshot_date", "ticker", "event", "name", "composite_figi")
    )
