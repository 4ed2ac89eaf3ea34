"""Audit reports on the delivery, sequencing and bar eligibility of flagged trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    when,
)

from barsmith.functions import clock
from barsmith.functions.labels import SALE_CONDITIONS, Enumeration
from barsmith.functions.rules import is_uncorrected
from barsmith.operators import slices
from barsmith.operators.quantiles import exact_percentiles
from barsmith.operators.small import broadcast_if_small


def exclusion_reasons(trades: DataFrame) -> DataFrame:
    """Count each day's trades by the first matching reason for exclusion from daily bars."""
    reason = (
        when(~is_uncorrected(), "corrected")
        .when(col("price") == 0, "zero_price")
        .when(col("size") == 0, "zero_size")
        .when(col("update_day"), "eligible")
        .when(col("update_intraday"), "extended_hours")
        .otherwise("condition")
    )
    return trades.groupBy("day", reason.alias("reason")).agg(
        count("*").alias("trade_count"),
        F.sum("size").alias("volume"),
        count_distinct("ticker").alias("ticker_count"),
    )


def condition_usage(
    trades: DataFrame, labels: Enumeration = SALE_CONDITIONS
) -> DataFrame:
    """Return trade count, volume, trade share and date range per tape and sale condition."""
    # Add a null code to every trade so each tape's total is computed in the same pass.
    codes = array_union(coalesce("conditions", array()), array(lit(None)))
    usage_df = (
        trades.withColumn("code", explode(codes))
        .groupBy("tape", "code")
        .agg(
            count("*").alias("trade_count"),
            F.sum("size").alias("volume"),
            F.min("time_ns").alias("first_ns"),
            F.max("time_ns").alias("last_ns"),
        )
    )
    trade_share = col("trade_count") / F.max("trade_count").over(
        Window.partitionBy("tape")
    )
    return usage_df.select(
        "tape",
        "code",
        labels.name(col("code")).alias("label"),
        "trade_count",
        "volume",
        trade_share.alias("trade_share"),
        clock.day_of_ns(col("first_ns")).alias("first_day"),
        clock.day_of_ns(col("last_ns")).alias("last_day"),
    ).filter("code IS NOT NULL")


def delivery_completeness(trades: DataFrame) -> DataFrame:
    """Return the cumulative fraction of each day's trades received as of each file date."""
    deliveries_df = trades.groupBy("day", "file_date").agg(
        count("*").alias("trade_count"), F.sum("size").alias("volume")
    )
    day_window = Window.partitionBy("day")
    running_count = F.sum("trade_count").over(
        slices.cumulative_window(day_window.orderBy("file_date"))
    )
    return deliveries_df.select(
        "day",
        "file_date",
        datediff("file_date", "day").alias("days_late"),
        "trade_count",
        "volume",
        (running_count / F.sum("trade_count").over(day_window)).alias("completeness"),
    )


def reporting_latency(trades: DataFrame, slow_seconds: int = 10) -> DataFrame:
    """Compute venue-to-tape latency statistics per day and venue. Percentiles are exact."""
    keys = ["day", "exchange"]
    latency_df = trades.withColumn(
        "latency", col("time_ns") - col("time_participant_ns")
    )
    totals_df = latency_df.groupBy(*keys).agg(
        count("*").alias("trade_count"),
        count("latency").alias("measured"),
        count_if(col("latency") < 0).alias("negative_count"),
        count_if(col("latency") > slow_seconds * clock.SECOND_NS).alias("slow_count"),
        F.max("latency").alias("max_ns"),
        F.max(col("time_ns") - col("time_trf_ns")).alias("max_trf_ns"),
    )
    percentiles_df = exact_percentiles(
        latency_df, keys, "latency", {"p50_ns": 50, "p99_ns": 99}
    )
    count_columns = ("trade_count", "measured", "negative_count", "slow_count")
    return totals_df.join(percentiles_df, keys, "left").select(
        *keys, *count_columns, "p50_ns", "p99_ns", "max_ns", "max_trf_ns"
    )


def sequence_order(trades: DataFrame) -> DataFrame:
    """Count duplicate and out-of-order sequence numbers per ticker and day.

    A row is out of order if its timestamp precedes that of a row with a lower sequence number.
    """
    sequence_number = col("sequence_number")
    time_ns = col("time_ns")
    lateness_ns = greatest(col("latest_before") - time_ns, lit(0))

    def count_anomalies(sliced: slices.SlicedFrame) -> DataFrame:
        running_max_df = sliced.with_maxima(number=sequence_number, latest=time_ns)
        return running_max_df.groupBy("ticker", "day").agg(
            count("*").alias("trade_count"),
            count_if(sequence_number == col("number_before")).alias("repeated"),
            count_if(lateness_ns > 0).alias("out_of_order"),
            F.max(lateness_ns).alias("max_step_back_ns"),
        )

    return slices.split_into_slices(
        trades, order=["sequence_number", "time_ns"]
    ).by_part(count_anomalies)


def symbol_coverage(trades: DataFrame, tickers: DataFrame) -> DataFrame:
    """List `unlisted` (traded, not listed) and `silent` (the reverse) symbols per snapshot day."""
    listed_df = tickers.select(col("snapshot_date").alias("day"), "ticker").distinct()
    traded_df = trades.groupBy("day", "ticker").agg(
        count("*").alias("trade_count"), F.sum("size").alias("volume")
    )
    snapshot_days_df = broadcast_if_small(listed_df.select("day").distinct())
    joined_df = traded_df.join(snapshot_days_df, "day").join(
        listed_df.withColumn("listed", lit(True)), ["day", "ticker"], "full"
    )
    status = when(col("listed"), "silent").otherwise("unlisted")
    return (
        joined_df.filter("listed IS NULL OR trade_count IS NULL")
        .select("day", "ticker", status.alias("status"), "trade_count", "volume")
        .fillna(0, ["trade_count", "volume"])
    )
