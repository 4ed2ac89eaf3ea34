"""Versions of trades and bars: which one stands, and which one was known when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lead,
    struct,
    when,
)

from barsmith.functions import clock
from barsmith.functions.rules import STANDARD_RULES, TradeConditionRules
from barsmith.operators import bars
from barsmith.operators.flags import flag_trades
from barsmith.operators.slices import cumulative_window
from barsmith.operators.small import broadcast_if_small
from barsmith.storage import tables
from barsmith.storage.store import Store, Table
from barsmith.workspace import materialize

# Correction indicators of the consolidated tape.
LATER_CORRECTED = 1
LATER_ERRONEOUS, LATER_CANCELLED = 7, 8
CANCEL_RECORD = 10
ERROR_RECORD = 11
CORRECTION_RECORD = 12

_VOIDING_CODES = (LATER_ERRONEOUS, LATER_CANCELLED, CANCEL_RECORD, ERROR_RECORD)
_FOLLOW_UP_CODES = (CANCEL_RECORD, ERROR_RECORD, CORRECTION_RECORD)
OUTCOMES = ("amended", "cancelled", "unmatched")

LATEST_TRADES = Table(
    "latest_trades",
    columns=f"copies bigint, amended boolean, {tables.TRADES.columns}",
    sort_by=tables.TRADES.sort_by,
    partition_by="day",
)
RESOLVED_TRADES = Table(
    "resolved_trades",
    columns=f"outcome string, reports bigint, {tables.TRADES.columns}",
    sort_by=tables.TRADES.sort_by,
    partition_by="day",
)
CORRECTED_DAILY_BARS = tables.define_bar_table("agg1d_corrected", "year")


def get_latest_versions(trades: DataFrame) -> DataFrame:
    """Keep one row per ticker, time and sequence number, with `copies` and `amended`.

    The latest delivery wins, then the greatest correction, price and size. The winner is picked by
    an aggregation, so any number of copies is reduced where it is read.
    """
    keys = ("ticker", "time_ns", "sequence_number")
    terms = ("correction", "price", "size")
    differs = [F.min(name) != F.max(name) for name in terms]
    kept = (
        trades.fillna(0, "correction")
        .groupBy(*keys)
        .agg(
            F.max(_pack_row(trades, leading=("file_date", *terms), without=keys)).alias(
                "kept"
            ),
            count("*").alias("copies"),
            greatest(*differs).alias("amended"),
        )
    )
    return kept.select(*keys, "kept.*", "copies", "amended")


def resolve_corrections(
    trades: DataFrame, rules: TradeConditionRules = STANDARD_RULES
) -> DataFrame:
    """Match all reports of a trade and return it once, with its `outcome` and `reports`.

    Reports belong together if they share ticker, day, venue and the venue's trade number; without
    such a number, they must share the time and sequence number. The outcome is

    * `unmatched` if only cancel, error or correction records arrived, and no trade;
    * `cancelled` if any report marks the trade as cancelled or erroneous;
    * `amended` if it is marked as corrected, or its reports differ in price or size;
    * otherwise `clean`.

    A trade marked as corrected already holds the right terms, and its correction record the wrong
    ones, so the latest trade report stands. Trades that stand lose that mark and are flagged anew.
    """
    code = col("correction")
    is_trade = ~code.isin(*_FOLLOW_UP_CODES)
    numbered = col("id") != 0
    reports = trades.fillna(0, "correction").withColumn("is_trade", is_trade)
    keys = ("ticker", "day", "exchange", "id")
    stand_ins = [when(~numbered, col(name)) for name in ("time_ns", "sequence_number")]
    precedence = (
        "is_trade",
        "file_date",
        "correction",
        "sequence_number",
        "price",
        "size",
    )

    changed = (F.min("price") != F.max("price")) | (F.min("size") != F.max("size"))
    outcome = (
        when(~bool_or("is_trade"), "unmatched")
        .when(bool_or(code.isin(*_VOIDING_CODES)), "cancelled")
        .when(
            bool_or(code.isin(LATER_CORRECTED, CORRECTION_RECORD)) | changed, "amended"
        )
        .otherwise("clean")
    )
    matched = reports.groupBy(*keys, *stand_ins).agg(
        F.max(_pack_row(reports, leading=precedence, without=keys)).alias("kept"),
        outcome.alias("outcome"),
        count("*").alias("reports"),
    )
    final_code = (
        when(
            (col("outcome") == "cancelled") & ~code.isin(*_VOIDING_CODES),
            LATER_CANCELLED,
        )
        .when(code == LATER_CORRECTED, 0)
        .otherwise(code)
    )
    resolved = matched.select(*keys, "kept.*", "outcome", "reports").drop("is_trade")
    return flag_trades(
        resolved.withColumn("correction", final_code.cast("smallint")), rules
    )


def rebuild_corrected_tape(store: Store, trades: DataFrame) -> DataFrame:
    """Store the resolved trades and the daily bars of those that stand.

    Return one row per ticker and day: how many trades had each outcome, and the corrected bar,
    which is null if no eligible trade stands.
    """
    with store.transaction() as change:
        tape = change.replace(RESOLVED_TRADES, resolve_corrections(trades)).rows()
        change.replace(CORRECTED_DAILY_BARS, bars.build_daily_bars(tape))
    outcomes = (
        store.read(RESOLVED_TRADES)
        .groupBy("ticker", "day")
        .agg(
            F.sum("reports").alias("reports"),
            *(count_if(col("outcome") == name).alias(name) for name in OUTCOMES),
        )
    )
    stored = store.read(CORRECTED_DAILY_BARS)
    corrected = stored.select(
        "ticker", tables.bar_day().alias("day"), *bars.MEASURE_COLUMNS
    )
    return outcomes.join(corrected, ["ticker", "day"], "left")


def apply_notices(
    trades: DataFrame, notices: DataFrame, rules: TradeConditionRules = STANDARD_RULES
) -> DataFrame:
    """Apply a separate feed of cancel, error and correction notices to the trades that they name.

    A notice names every report with its ticker, venue, trade number and day. Any cancel or error
    voids them; otherwise the latest correction gives their price and size. Every trade comes back
    once, flagged anew, with its `outcome` (`cancelled`, `amended` or `clean`) and its old terms.
    """
    keys = ["ticker", "exchange", "id", "day"]
    code = col("correction")
    terms = struct("time_ns", "sequence_number", "file_date", "price", "size")
    dated = notices.withColumn("day", clock.day_of_ns(col("time_ns")))
    verdicts = dated.groupBy(keys).agg(
        F.min(code).alias("notice"), F.max(terms).alias("latest")
    )
    amends = col("notice") == CORRECTION_RECORD
    mark = when(col("notice") == CANCEL_RECORD, LATER_CANCELLED)
    mark = mark.when(col("notice") == ERROR_RECORD, LATER_ERRONEOUS)
    outcome = (
        when(amends, "amended").when(mark.isNotNull(), "cancelled").otherwise("clean")
    )
    changes = {
        "outcome": outcome,
        "correction": mark.when(amends, 0).otherwise(code).cast("short"),
    }
    for name in ("price", "size"):
        changes[f"old_{name}"] = col(name)
        changes[name] = when(amends, col("latest")[name]).otherwise(col(name))
    matched = trades.join(
        broadcast_if_small(materialize(verdicts, "verdicts")), keys, "left"
    )
    return flag_trades(matched.withColumns(changes).drop("notice", "latest"), rules)


def build_daily_bar_versions(trades: DataFrame) -> DataFrame:
    """Return each daily bar as it stood after each delivery that changed it.

    A version holds from `known_from` until just before `known_to`, which is null for the latest. A
    backtest that picks the version of its own date never sees trades that had not yet arrived.
    """
    by_delivery = Window.partitionBy("ticker", "day").orderBy("file_date")
    return bars.merge_over_window(
        bars.build_daily_bars(trades, "file_date"), cumulative_window(by_delivery)
    ).select(
        "ticker",
        "day",
        col("file_date").alias("known_from"),
        lead("file_date").over(by_delivery).alias("known_to"),
        *bars.MEASURE_COLUMNS,
    )


def _pack_row(
    rows: DataFrame, leading: tuple[str, ...], without: tuple[str, ...]
) -> Column:
    """Pack a row into a struct that compares by the `leading` columns first."""
    return struct(
        *leading, *(name for name in rows.columns if name not in leading + without)
    )
