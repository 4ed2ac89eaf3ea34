"""Exact arithmetic on nanoseconds and prices.

Floating-point sums are order-dependent, so they would differ between runs and between batch and
streaming. Notional value is therefore split into two parts: integer micro-dollars, which sum
exactly, and a floating-point remainder, which is zero for prices with up to six decimal places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    lit,
    log2,
    pmod,
    rint,
    signum,
    try_divide,
    try_subtract,
    when,
)

MICROS_PER_DOLLAR = 1e6

# Below this price, scaling the double is a cheap and exact conversion to micro-dollars.
_SCALING_LIMIT = 1e9
# Below this price, millions of micro-dollar * size products can be summed within 38 digits.
_EXACT_PRICE_LIMIT = 1e15


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding down. `/` would cast to double and lose precision."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def ceil_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding up."""
    return -floor_div(-value, divisor)


def half_even_div(value: Column, divisor: Column) -> Column:
    """Divide integers, rounding half to even (banker's rounding)."""
    quotient = floor_div(value, divisor)
    rounds_up = pmod(value, divisor) * 2 + pmod(quotient, lit(2)) > divisor
    return quotient + rounds_up.cast("int")


def price_micros(price: Column) -> Column:
    """Return a price in integer micro-dollars, or null if it is too large to represent exactly."""
    magnitude = F.abs(price)
    micros = when(magnitude < _SCALING_LIMIT, _to_micros_via_rounding(price))
    return micros.when(magnitude < _EXACT_PRICE_LIMIT, _to_micros_via_decimal(price))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two integers without overflow, returning null if either exceeds 16 digits."""
    return left.try_cast("decimal(16,0)") * right.try_cast("decimal(16,0)")


def value_micros(price: Column, size: Column) -> Column:
    """Return the exact part of the notional value (price * size), in micro-dollars."""
    magnitude = F.abs(price)
    shares = size.cast("decimal(16,0)")
    # Multiply within each branch to keep typical prices in Spark's compact 18-digit decimal form.
    notional = when(magnitude < _SCALING_LIMIT, _to_micros_via_rounding(price) * shares)
    return notional.when(
        magnitude < _EXACT_PRICE_LIMIT, _to_micros_via_decimal(price) * shares
    ).otherwise(0)


def value_remainder(price: Column, size: Column) -> Column:
    """Return the part of the notional value not covered by `value_micros`, in dollars."""
    rounded = rint(price * MICROS_PER_DOLLAR) / MICROS_PER_DOLLAR
    exact_part = when(F.abs(price) < _SCALING_LIMIT, rounded)
    return (
        price - exact_part.when(F.abs(price) < _EXACT_PRICE_LIMIT, price).otherwise(0)
    ) * size


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(
        when(condition, col(value) if isinstance(value, str) else value).otherwise(0)
    )


def magnitude_bucket(value: Column, buckets_per_doubling: int = 64) -> Column:
    """Map numbers of any magnitude to a bounded set of order-preserving, log-scale buckets."""
    signed_log = signum(value) * log2(F.abs(value.cast("double")) + 1)
    return floor(signed_log * buckets_per_doubling)


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale values from [low, high] to [0, 1], preserving order; null if the bounds are equal."""
    # Subtract integers in their own type, since nearby values may round to the same double.
    # If the range overflows that type, halve the operands first.
    range_fits = try_subtract(high, low) < float("inf")
    overflow_fallback = (value / 2 - low / 2) / (high / 2 - low / 2)
    return when(range_fits, try_divide(value - low, high - low)).otherwise(
        overflow_fallback
    )


def _to_micros_via_rounding(price: Column) -> Column:
    return rint(price * MICROS_PER_DOLLAR).cast("bigint").cast("decimal(18,0)")


def _to_micros_via_decimal(price: Column) -> Column:
    return (price.cast("decimal(21,6)") * int(MICROS_PER_DOLLAR)).cast("decimal(21,0)")
