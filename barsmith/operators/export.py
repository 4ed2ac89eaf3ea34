"""Client-facing bar format: JSON number strings and epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, unix_millis, when

from barsmith.functions.number_text import json_number
from barsmith.functions.numbers import MICROS_PER_DOLLAR, half_even_div

# Numeric export columns, in the order that clients expect.
NUMBER_COLUMNS = ("volume", "vwap", "open", "close", "high", "low")
VWAP_DECIMALS = 4


def format_for_export(bars: DataFrame, *leading_columns: str) -> DataFrame:
    """Format bars for export, with `leading_columns` first."""
    return bars.withColumn("vwap", _rounded_vwap()).select(
        *leading_columns,
        *(json_number(col(name)).alias(name) for name in NUMBER_COLUMNS),
        unix_millis("time").alias("time_ms"),
        col("count").alias("n"),
    )


def _rounded_vwap() -> Column:
    """Round VWAP from the exact quotient, as the nearest double may round a tie the wrong way."""
    scale = 10**VWAP_DECIMALS
    size = col("total_size")
    value = col("value_micros")
    divisor = size * int(MICROS_PER_DOLLAR / scale)
    # A remainder above one micro-dollar per share means a price was too large to represent exactly.
    is_inexact = F.abs("value_rest") > size / MICROS_PER_DOLLAR
    # Decimal division is slow and only needed for values in the trillions of dollars.
    fits_long = F.abs(value.cast("double")) < 2.0**62
    scaled_vwap = (
        when(is_inexact, rint(col("vwap") * scale))
        .when(fits_long, half_even_div(value.cast("bigint"), divisor))
        .otherwise(half_even_div(value, divisor))
    )
    return when(size > 0, scaled_vwap / scale)
