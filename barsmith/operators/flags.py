"""Per-trade columns: eligibility flags, calendar keys and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barsmith.functions import clock
from barsmith.functions.labels import SALE_CONDITIONS, TAPES, VENUES, Enumeration
from barsmith.functions.rules import STANDARD_RULES, TradeConditionRules

# Map each flag column to the rule that sets it.
LIVE_FLAGS = {"update_intraday": "updateIntraday", "update_day": "updateDay"}
FEED_FLAGS = {
    "price_eligible": "neverAgg",
    "update_high_low": "updateHighLow",
    "update_last": "updateLast",
    "update_volume": "updateVolume",
}


def flag_trades(
    trades: DataFrame, rules: TradeConditionRules = STANDARD_RULES
) -> DataFrame:
    """Add `update_intraday`, `update_day` and the New York `day`.

    Trades are stored with this schema, and all downstream jobs expect it.
    """
    flagged = rules.judge(trades, **LIVE_FLAGS)
    return flagged.withColumn("day", clock.day_of_ns(col("time_ns")))


def flag_by_feed(
    trades: DataFrame, rules: TradeConditionRules = STANDARD_RULES
) -> DataFrame:
    """Add the consolidated flags, using the rules for each trade's feed."""
    return rules.judge(trades, **FEED_FLAGS)


def label_trades(
    trades: DataFrame,
    venues: Enumeration = VENUES,
    conditions: Enumeration = SALE_CONDITIONS,
) -> DataFrame:
    """Add labels for each trade's tape, venue, reporting facility and sale conditions."""
    return trades.withColumns(
        {
            "tape_label": TAPES.label(col("tape")),
            "exchange_label": venues.label(col("exchange")),
            "trf_label": venues.label(col("trf")),
            "condition_names": conditions.names(col("conditions")),
        }
    )
