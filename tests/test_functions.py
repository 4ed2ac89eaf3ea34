"""Tests for column expressions: eligibility rules, time handling, labels and number formatting."""

from __future__ import annotations

import datetime as dt
import random
import struct
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, unix_seconds

from barsmith.functions import clock, numbers
from barsmith.functions.number_text import json_number
from barsmith.functions.rules import SIGNATURES, STANDARD_RULES, register_sql_functions
from barsmith.operators.flags import flag_by_feed
from tests.builders import NANOS_PER_SECOND, make_flagged_trades, to_epoch_nanos, trade


def evaluate(spark, values, column_fn):
    df = spark.createDataFrame(pa.table({"value": values}))
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


@pytest.fixture(scope="module")
def every_code(spark):
    trades = [
        trade("2024-01-02 10:00:00", conditions=[14, code], id=code, tape=tape)
        for code in range(256)
        for tape in (1, 2, 3)
    ]
    return make_flagged_trades(spark, trades)


@pytest.mark.parametrize(
    ("flag", "failing"),
    [
        ("update_intraday", "10 15 16 17 18 19 21 22 23 24 29 30 33 38 40 46 52 53"),
        ("update_day", "10 12 15 16 17 18 19 21 22 23 24 29 30 33 38 40 46 52 53"),
        ("update_high_low", "2 7 15 16 20 21 29 37 52 53"),
        ("update_last", "2 7 15 16 20 21 29 37 52 53"),
        ("update_volume", "15 16 38"),
    ],
)
def test_rules_exclude_exactly_the_listed_condition_codes(every_code, flag, failing):
    excluded = (
        flag_by_feed(every_code).filter(f"{flag} IS NOT TRUE").select("id").collect()
    )
    assert sorted(row.id for row in excluded) == sorted(
        3 * [int(code) for code in failing.split()]
    )


def test_sql_functions_use_latest_registered_rules(spark, every_code):
    rules = STANDARD_RULES.also_excluding(
        cta_last=[1], utp_last=[3], utp_high_low=[4], volume=[5]
    )
    sql_calls = {
        "update_intraday": "updateIntraday(price, size, conditions, correction)",
        "update_day": "updateDay(price, size, conditions, correction)",
        "price_eligible": "neverAgg(conditions)",
        "update_high_low": "updateHighLow(conditions, tape)",
        "update_last": "if(tape = 1, ctaUpdateLast(conditions), utpUpdateLast(conditions))",
        "update_volume": "updateVolume(conditions)",
    }
    mismatch_predicate = " OR ".join(
        f"NOT {flag} <=> {call}" for flag, call in sql_calls.items()
    )
    query = f"SELECT DISTINCT id FROM {{t}} WHERE {mismatch_predicate}"
    trades = flag_by_feed(every_code, rules)

    register_sql_functions(spark, rules)
    assert spark.sql(query, t=trades).collect() == []
    register_sql_functions(spark)
    assert {row.id for row in spark.sql(query, t=trades).collect()} == {1, 3, 4, 5}


def test_redefined_sql_rule_propagates_to_dependent_rules(spark):
    query = "SELECT updateDay(1.0, 50, NULL, 0)"
    register_sql_functions(spark)
    assert spark.sql(query).first()[0]
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION updateIntraday({SIGNATURES["updateIntraday"]})
            RETURNS BOOLEAN RETURN size >= 100"""
    )
    assert not spark.sql(query).first()[0]
    register_sql_functions(spark)


def test_days_use_new_york_time_across_dst_transitions(spark):
    times = [
        "2024-03-10 23:59:59.999999999",
        "2024-03-11 00:00:00",
        "2024-11-03 23:30:00",
    ]
    times.append("1969-12-31 18:59:59.999999999")
    epoch_nanos = [to_epoch_nanos(time) for time in times]

    days = evaluate(spark, epoch_nanos, clock.day_of_ns)
    assert days == [dt.date.fromisoformat(time[:10]) for time in times]
    day_starts = evaluate(spark, days, lambda day: unix_seconds(clock.day_start(day)))
    assert day_starts == [
        to_epoch_nanos(f"{time[:10]} 00:00:00") // NANOS_PER_SECOND for time in times
    ]
    minute_starts = evaluate(
        spark, epoch_nanos, lambda ns: unix_seconds(clock.floor_to_minute(ns))
    )
    assert minute_starts == [
        to_epoch_nanos(f"{time[:16]}:00") // NANOS_PER_SECOND for time in times
    ]


def test_json_number_formats_shortest_round_trip_decimal(spark):
    rng = random.Random(1)
    values = [
        610.0,
        10.5,
        1e-4,
        -3.0,
        8e9,
        2e23,
        1e23,
        0.1 + 0.2,
        12345678.9,
        1e300,
        -1e-300,
    ]
    values += [round(rng.uniform(0, 10 ** rng.randint(-3, 9)), 6) for _ in range(3000)]
    values += [rng.uniform(-1, 1) for _ in range(1000)]
    random_doubles = struct.unpack("1000d", rng.randbytes(8000))
    values += [value for value in random_doubles if 1e-307 < abs(value) < 1e308]
    expected = [np.format_float_positional(value, trim="-") for value in values]
    actual = evaluate(spark, values, json_number)

    assert actual[:3011] == expected[:3011]
    assert [float(text) for text in actual] == values
    assert [len(text) for text in actual] == [len(text) for text in expected]
    special_values = [None, float("nan"), float("-inf"), -0.0]
    assert evaluate(spark, special_values, json_number) == ["null", "null", "null", "0"]


def test_division_rounds_half_to_even(spark):
    values = [*range(-25, 26), 2**62 + 1]
    rounded = evaluate(
        spark, values, lambda value: numbers.half_even_div(value, lit(10))
    )
    assert rounded == [round(Fraction(value, 10)) for value in values]


@pytest.mark.parametrize(
    "values",
    [[2**62, 2**62 + 1, 2**62 + 2], [-(2**63), 0, 2**63 - 1], [-1e308, 0.0, 1e308]],
)
def test_min_max_scale_handles_narrow_and_wide_ranges(spark, values):
    bounds = lit(values[0]), lit(values[-1])
    assert evaluate(spark, values, lambda x: numbers.min_max_scale(x, *bounds)) == [
        0,
        0.5,
        1,
    ]
