"""Readers for Parquet market data, stored in a directory with one `<name>.parquet` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barsmith.functions.labels import Enumeration
from barsmith.operators.flags import flag_trades
from barsmith.sources.exchanges import build_dictionary

_TRADES_SCHEMA = """
    sequence_number bigint, tape tinyint, id bigint, ticker string, time_ns bigint,
    time_participant_ns bigint, time_trf_ns bigint, price double, size bigint,
    conditions array<smallint>, correction smallint, exchange bigint, trf bigint,
    file_date date"""
_LINES_SCHEMA = "file_name string, line_no bigint, line string"
_LABELS_SCHEMA = "code bigint, label string"

SCHEMAS = {
    "trades": _TRADES_SCHEMA,
    "trade_corrections": _TRADES_SCHEMA,
    "tickers": """
        ticker string, snapshot_date date, name string, primary_exchange string, type string,
        cik string, composite_figi string, share_class_figi string, phone_number string,
        description string, sic_code int, ticker_root string, homepage_url string,
        total_employees bigint, list_date date, share_class_shares_outstanding double,
        weighted_shares_outstanding double""",
    "exchanges": """
        id bigint, acronym string, asset_class string, locale string, mic string, name string,
        operating_mic string, participant_id string, type string, url string""",
    "exchange_responses": "response_id bigint, fetched_at timestamp, body string",
    "trade_lines": _LINES_SCHEMA,
    "ticker_lines": _LINES_SCHEMA,
    "exchange_labels": _LABELS_SCHEMA,
    "condition_labels": _LABELS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trades with the stored table's columns, flagged using the standard rules."""
    trades = read_table(spark, data_dir, "trades")
    return flag_trades(trades.withColumn("file_name", lit(None).cast("string")))


def read_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickers")


def read_venue_labels(spark: SparkSession, data_dir: str) -> Enumeration:
    return Enumeration.from_table(read_table(spark, data_dir, "exchange_labels"))


def read_condition_labels(spark: SparkSession, data_dir: str) -> Enumeration:
    return Enumeration.from_table(read_table(spark, data_dir, "condition_labels"))


def read_venue_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the venue lookup table, with one row per ID."""
    exchanges = read_table(spark, data_dir, "exchanges")
    return build_dictionary(exchanges, read_venue_labels(spark, data_dir))
