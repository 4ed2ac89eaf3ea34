"""Streaming jobs that maintain bar tables and a change feed of bar revisions."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when

from barsmith.operators import bars
from barsmith.plans.bar_tables import append_bars
from barsmith.storage import tables
from barsmith.storage.store import Store, Table, Transaction
from barsmith.streaming.runner import PRINT_COLUMNS, StreamJob
from barsmith.streaming.state import read_within_batch_bounds

# Internal job state: the full aggregation state of each revision, partitioned by day.
BAR_REVISIONS = Table(
    "bar_revisions",
    columns=f"{tables.BAR_COLUMNS}, revision int, day date",
    sort_by=("ticker", "time", "revision"),
    partition_by="day",
    partition_value=tables.bar_day,
)

# The change feed that subscribers read, with one partition per publication.
BAR_FEED = Table(
    "bar_feed",
    columns=f"{tables.PUBLIC_BAR_COLUMNS}, revision int, publication bigint",
    sort_by=("ticker", "time"),
    partition_by="publication",
)

_PUBLICATIONS_KEY = "bar-feed-publications"


def publish_revisions(txn: Transaction, trades: DataFrame) -> None:
    """Append a new revision to the feed for every minute bar affected by these trades."""
    keys = ["ticker", "time"]
    unpublished = bars.build_minute_bars(trades).withColumn("revision", lit(0))
    new_bars = txn.stage(BAR_REVISIONS.conform(unpublished))

    history = read_within_batch_bounds(txn.store, BAR_REVISIONS, new_bars).join(
        new_bars, keys, "semi"
    )
    newest_first = Window.partitionBy(*keys).orderBy(desc("revision"))
    latest = history.withColumn("age", row_number().over(newest_first)).filter(
        "age = 1"
    )
    revised_bars = bars.merge(
        latest.drop("age").unionByName(new_bars),
        keys,
        (F.max("revision") + 1).alias("revision"),
    )
    staged_revisions = txn.append(BAR_REVISIONS, revised_bars).rows()
    publication_id = txn.store.noted(_PUBLICATIONS_KEY, 0) + 1
    txn.append(
        BAR_FEED, staged_revisions.withColumn("publication", lit(publication_id))
    )
    txn.note(_PUBLICATIONS_KEY, publication_id)


LIVE_BARS_JOB = StreamJob(
    "live-bars",
    partial(append_bars, into=tables.LIVE_BARS),
    reads=(*PRINT_COLUMNS, "update_intraday", "update_day"),
    appends_to=tables.LIVE_BARS,
)
CONSOLIDATED_BARS_JOB = StreamJob(
    "consolidated-bars",
    partial(append_bars, into=[tables.CONSOLIDATED_DAILY_BARS]),
    reads=(*PRINT_COLUMNS, "tape", "conditions"),
    appends_to=[tables.CONSOLIDATED_DAILY_BARS],
)
BAR_FEED_JOB = StreamJob(
    "bar-feed",
    publish_revisions,
    reads=(*PRINT_COLUMNS, "update_intraday"),
    appends_to=[BAR_REVISIONS],
)


def read_live_bars(store: Store) -> DataFrame:
    """Return the union of the three live bar tables, tagged with `table_name`."""
    tagged_dfs = (
        bars.publish(store.read(table)).select(lit(table.name).alias("table_name"), "*")
        for table in tables.LIVE_BARS
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def read_consolidated_bars(store: Store) -> DataFrame:
    """Return the consolidated daily bars that currently have eligible prices."""
    return bars.publish_consolidated(store.read(tables.CONSOLIDATED_DAILY_BARS))


def read_bar_feed(store: Store, after_publication: int = 0) -> DataFrame:
    """Return the bar revisions published after `after_publication`.

    A bar's first `revision` is `provisional`; each later one is `revised` and supersedes the last.
    Bars are never final, because a late trade can arrive at any time.
    """
    status = (
        when(col("revision") == 1, "provisional").otherwise("revised").alias("status")
    )
    updates = store.read(
        BAR_FEED, range(after_publication + 1, store.noted(_PUBLICATIONS_KEY, 0) + 1)
    )
    return updates.select(
        "publication", "ticker", "time", "revision", status, *bars.MEASURE_COLUMNS
    )
