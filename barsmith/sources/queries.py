"""Queries that validate raw lines and flag and label trades in a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barsmith.functions.rules import (
    STANDARD_RULES,
    TradeConditionRules,
    register_sql_functions,
)
from barsmith.operators.flags import flag_by_feed, label_trades
from barsmith.sources.datasets import (
    read_condition_labels,
    read_table,
    read_trades,
    read_venue_dictionary,
    read_venue_labels,
)
from barsmith.sources.delimited import FileFormat, detect_header_drift, rejected
from barsmith.sources.lines import TextFiles
from barsmith.sources.ticker_files import TICKER_FORMAT
from barsmith.sources.trade_files import parse_trades, build_trade_format
from barsmith.storage import tables
from barsmith.storage.store import Store

_TRADE_KEY = ("ticker", "time_ns", "sequence_number")

# Feed-specific rules that also exclude extended-hours and out-of-sequence trades from prices.
FEED_RULES = STANDARD_RULES.also_excluding(
    cta_high_low=(12, 13),
    utp_high_low=(12,),
    cta_last=(10, 12, 13, 22),
    utp_last=(12, 13, 32),
)

RULE_COUNTS_SQL = """
    SELECT ticker, tape, count(*) AS trade_count,
           count_if(intraday) AS intraday_count, count_if(daily) AS day_count,
           count_if(high_low) AS high_low_count, count_if(last_sale) AS last_count,
           count_if(volume) AS volume_count
    FROM (SELECT ticker, tape,
                 updateIntraday(price, size, conditions, correction) AS intraday,
                 updateDay(price, size, conditions, correction) AS daily,
                 updateHighLow(conditions, tape) AS high_low,
                 updateLast(conditions, tape) AS last_sale,
                 updateVolume(conditions) AS volume
          FROM {trades})
    GROUP BY ticker, tape
"""


def quarantine_trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine trade lines that fail type, range or code validation, recording the reason."""
    files = TextFiles.from_lines(read_table(spark, data_dir, "trade_lines"))
    parsed = parse_trades(files, read_venue_labels(spark, data_dir))
    return Store.scratch(spark).save(tables.TRADE_QUARANTINE, rejected(parsed))


def quarantine_ticker_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine ticker records that fail to parse, recording the reason."""
    parsed = TICKER_FORMAT.parse(
        TextFiles.from_lines(read_table(spark, data_dir, "ticker_lines"))
    )
    return Store.scratch(spark).save(tables.TICKER_QUARANTINE, rejected(parsed))


def file_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each trade and ticker file's header differs from the expected schema."""

    def build_drift_report(
        source: str, table_name: str, file_format: FileFormat, separator: str
    ) -> DataFrame:
        expected_cols = [field.name for field in file_format.fields]
        report = detect_header_drift(
            read_table(spark, data_dir, table_name), expected_cols, separator
        )
        return report.select(lit(source).alias("source"), "*")

    trade_drift = build_drift_report("trades", "trade_lines", build_trade_format(), "|")
    return trade_drift.unionByName(
        build_drift_report("tickers", "ticker_lines", TICKER_FORMAT, ",")
    )


def feed_rule_flags(
    spark: SparkSession, data_dir: str, rules: TradeConditionRules = FEED_RULES
) -> DataFrame:
    """Compute each trade's eligibility flags using the consolidated rules for its feed."""
    flag_cols = ("price_eligible", "update_high_low", "update_last", "update_volume")
    return flag_by_feed(read_trades(spark, data_dir), rules).select(
        *_TRADE_KEY, "tape", *flag_cols
    )


def sql_rule_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades that pass each rule per ticker and tape, using the SQL rule functions."""
    register_sql_functions(spark)
    return spark.sql(RULE_COUNTS_SQL, trades=read_table(spark, data_dir, "trades"))


def decode_trade_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each trade's codes to labels, and encode its condition labels back to codes."""
    condition_labels = read_condition_labels(spark, data_dir)
    trades = read_trades(spark, data_dir)
    return label_trades(
        trades, read_venue_labels(spark, data_dir), condition_labels
    ).select(
        *_TRADE_KEY,
        "tape_label",
        "exchange_label",
        "trf_label",
        "condition_names",
        condition_labels.codes(col("condition_names")).alias("condition_codes"),
    )
