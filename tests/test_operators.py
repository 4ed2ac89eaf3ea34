"""Check distributed operators against brute force, with limits low enough to hit on small data."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barsmith.analytics.correlation import find_correlated_peers
from barsmith.operators import slices
from barsmith.operators.components import connected_components
from barsmith.operators.quantiles import exact_percentiles
from barsmith.operators.small import broadcast_if_small
from barsmith.operators.smoothing import ExponentialAverage, with_exponential_averages
from tests.support import assert_same_rows, get_physical_plan, session_settings


@pytest.mark.parametrize(
    ("time", "number"),
    [
        pytest.param("id * id", "id", id="busy day"),
        pytest.param("if(id = 0, 1e15, id)", "id", id="busy instant"),
        pytest.param("5", "(id - 60000) * 150000000000000", id="one nanosecond"),
        pytest.param("if(id = 0, 9, 5)", "7", id="copies"),
    ],
)
def test_slices_stay_within_limit_for_skewed_key(spark, time, number):
    df = spark.range(120_000).selectExpr(
        "if(id % 3 = 0, -1, id % 100) AS name",
        f"bigint({time}) AS time",
        f"{number} AS number",
    )
    sliced_df = slices.split_into_slices(df, ["name"], ["time", "number"]).rows
    (max_slice_rows,) = (
        sliced_df.groupBy("name", "slice").count().agg(F.max("count")).first()
    )

    assert max_slice_rows <= slices.slice_limit(spark, 120_000) < 40_000
    assert_same_rows(sliced_df.select(df.columns), df)


def test_slice_limit_is_capped_for_large_tables(spark):
    assert (
        slices.slice_limit(spark, 10**12) == slices.slice_limit(spark, 10**13) < 10**7
    )


def test_percentiles_are_exact_with_skewed_buckets(spark):
    rng = random.Random(3)
    values_by_group = {
        "narrow": [10**15 + rng.randrange(10**6) for _ in range(600)]
        + [10**15 + 10**12, 1, None],
        "signed": [rng.randint(-50, 50) for _ in range(200)],
        "constant": [7] * 50,
    }
    rows = [
        {"group": group, "x": x}
        for group, values in values_by_group.items()
        for x in values
    ]
    percentiles = {"p0": 0, "p15": 15, "p50": 50, "p100": 100}
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    result = exact_percentiles(
        df, ["group"], "x", percentiles, max_sorted_rows=5
    ).collect()

    assert len(result) == 3
    for group, *actual in result:
        sorted_values = sorted(x for x in values_by_group[group] if x is not None)
        ranks = [
            max(1, -(-len(sorted_values) * percent // 100))
            for percent in percentiles.values()
        ]
        assert actual == [sorted_values[rank - 1] for rank in ranks]


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = [(node, node + 1) for node in range(80)]
    star = [(100, leaf) for leaf in range(101, 160)]
    cycle = [(200, 201), (201, 202), (202, 200), (201, 200), (300, 300)]
    edges = spark.createDataFrame(
        pa.table(pd.DataFrame(chain + star + cycle, columns=["a", "b"]))
    )
    labels = connected_components(edges).toArrow().to_pandas()

    components = sorted(
        sorted(nodes) for _, nodes in labels.groupby("component")["node"]
    )
    assert components == [list(range(81)), list(range(100, 160)), [200, 201, 202]]


def test_exponential_averages_match_pandas_across_uneven_slices(spark):
    slice_lengths = [1, 1500, 2, 1, 40]
    values = np.random.default_rng(5).lognormal(3, 3, sum(slice_lengths))
    pdf = pd.DataFrame(
        {"name": "A", "part": np.repeat(range(5), slice_lengths), "x": values}
    )
    df = spark.createDataFrame(pa.table(pdf.reset_index()))
    averages = {
        f"keeps_{percent}": ExponentialAverage("x", percent / 100)
        for percent in (0, 20, 70, 99)
    }
    actual = with_exponential_averages(df, "name", "part", "index", averages).toArrow()

    for name, (_, decay) in averages.items():
        expected = pdf["x"].ewm(alpha=1 - decay, adjust=False).mean()
        assert actual.sort_by("index")[name].to_numpy() == pytest.approx(
            expected, rel=1e-12
        )


def test_correlated_peers_are_exact_across_blocks_with_outliers_and_constant_returns(
    spark,
):
    rng = np.random.default_rng(11)
    matrix = rng.normal(0, 0.01, (60, 24)) + rng.normal(0, 0.01, (60, 1))
    matrix[rng.random(matrix.shape) < 0.25] = np.nan
    matrix[:, 0] = np.where(np.arange(60) < 29, 0.1, matrix[:, 3] + 1e7)
    matrix[:, 1] = np.where(np.arange(60) < 29, rng.normal(0, 0.01, 60), np.nan)
    matrix[:, 2] = np.where(np.arange(60) < 29, np.nan, matrix[:, 3])
    matrix[:, 16:] = matrix[:, [15]]
    days = [dt.date(2024, 1, 1) + dt.timedelta(day) for day in range(60)]
    wide_pdf = pd.DataFrame(
        matrix, pd.Index(days, name="day"), [f"T{n:02}" for n in range(24)]
    )
    long_pdf = (
        wide_pdf.reset_index()
        .melt("day", var_name="ticker", value_name="daily_return")
        .dropna()
    )
    returns = spark.createDataFrame(
        pa.Table.from_pandas(long_pdf, preserve_index=False)
    )
    actual = (
        find_correlated_peers(returns, min_days=15, block_size=7)
        .sort("ticker", "place")
        .collect()
    )

    expected = []
    for ticker in wide_pdf:
        paired_returns = {
            peer: wide_pdf[[ticker, peer]].dropna()
            for peer in wide_pdf
            if peer != ticker
        }
        candidates = [
            (-round(np.corrcoef(pair.T)[0, 1], 9), peer, len(pair))
            for peer, pair in paired_returns.items()
            if len(pair) >= 15 and pair.nunique().min() > 1
        ]
        expected += [
            (ticker, peer, -neg_corr, count)
            for neg_corr, peer, count in sorted(candidates)[:5]
        ]
    assert [
        (row.ticker, row.peer, row.rounded, row.common_days) for row in actual
    ] == expected


def test_lookup_is_broadcast_only_within_row_limit(spark):
    df, lookup = spark.range(100), spark.range(10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        at_limit, over_limit = (
            df.join(broadcast_if_small(lookup, limit), "id") for limit in (10, 9)
        )
        assert "BroadcastHashJoin" in get_physical_plan(at_limit)
        assert "Broadcast" not in get_physical_plan(over_limit)
        assert at_limit.count() == over_limit.count() == 10
