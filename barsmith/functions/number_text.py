"""JSON number formatting for client exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    format_string,
    get,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    rint,
    rpad,
    substring_index,
    transform,
    when,
)

# A double needs at most 17 significant digits to round-trip; a decimal of up to 15 that does so
# is unique.
_SAFE_DIGITS, _MAX_DIGITS = 15, 17


def json_number(value: Column) -> Column:
    """Format a double as the shortest plain decimal that round-trips, e.g. `610` or `0.0001`.

    Null, NaN and infinity are formatted as the string `null`.
    """
    number = value.cast("double")
    java_text = number.cast("string")
    is_integer = (F.abs(number) < 10.0**_SAFE_DIGITS) & (number == rint(number))
    # Java does not use scientific notation in this range.
    is_plain_notation = (F.abs(number) >= 1e-3) & (F.abs(number) < 1e7)
    fits_six_decimals = number == rint(number * 1e6) / 1e6
    return (
        when(is_integer, number.cast("bigint").cast("string"))
        .when(is_plain_notation & fits_six_decimals, java_text)
        .when(F.abs(number) < float("inf"), _format_finite_number(number))
        .otherwise("null")
    )


def _format_finite_number(number: Column) -> Column:
    """Format the rare numbers that Java renders in scientific notation or with excess digits."""
    magnitude = F.abs(number)
    candidates = array(
        *(
            format_string(f"%.{precision - 1}e", magnitude)
            for precision in range(_SAFE_DIGITS, _MAX_DIGITS + 1)
        )
    )
    lossless_candidates = F.filter(
        candidates, lambda text: text.cast("double") == magnitude
    )
    shortest = get(transform(lossless_candidates, _expand_scientific_notation), 0)
    return concat(when(number < 0, "-").otherwise(""), shortest)


def _expand_scientific_notation(text: Column) -> Column:
    digits = regexp_replace(text, r"\.|0*e.*", "")
    num_integer_digits = substring_index(text, "e", -1).cast("int") + 1
    leading_zeros = repeat(lit("0"), -num_integer_digits)
    return (
        when(num_integer_digits <= 0, concat(lit("0."), leading_zeros, digits))
        .when(
            num_integer_digits >= length(digits), rpad(digits, num_integer_digits, "0")
        )
        .otherwise(overlay(digits, lit("."), num_integer_digits + 1, 0))
    )
