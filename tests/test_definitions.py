"""Check that each query with a SQL definition returns the same rows as that definition."""

from __future__ import annotations

import inspect
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from barsmith.analytics import queries as analytics
from barsmith.listings import queries as listings
from barsmith.operators import slices
from barsmith.plans import queries as plans
from barsmith.quality import queries as quality
from barsmith.sources import queries as sources
from tests.support import DEFINITIONS, assert_same_rows, run_sql_definition, sample_dir

QUERIES = {
    name: query
    for module in (sources, plans, quality, listings, analytics)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and name in DEFINITIONS
}


@pytest.fixture(scope="module")
def comparisons(spark, awkward_dir, request):
    """Run the selected comparisons concurrently; running serially would leave most cores idle."""
    data_dirs = {"awkward": awkward_dir, "sample": sample_dir("sf0.001")}

    # Two runs of the same query may create views with the same name, so serialize their planning.
    query_locks = {name: threading.Lock() for name in QUERIES}

    def compare(name: str, dataset: str) -> None:
        with query_locks[name]:
            result = QUERIES[name](spark, data_dirs[dataset])
        assert_same_rows(result, run_sql_definition(name, data_dirs[dataset]))

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("limit", [6, 80])
@pytest.mark.parametrize(
    "name",
    [
        "bad_ticks",
        "block_trade_impact",
        "clean_daily_bars",
        "implied_spread",
        "sequence_order_audit",
        "tick_rule_order_flow",
        "trading_gaps",
        "volume_at_price",
        "volume_bars",
    ],
)
def test_slicing_skewed_days_preserves_results(
    spark, awkward_dir, monkeypatch, name, limit
):
    # The low limit splits tied timestamps and duplicates; the high limit yields a few large slices.
    monkeypatch.setattr(slices, "slice_limit", lambda spark, total_rows: limit)
    monkeypatch.setattr(slices, "PARTS_PER_CUT", 4096 if limit < 10 else 100)
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_sql_definition(name, awkward_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "bad_ticks",
        "block_trade_impact",
        "sequence_order_audit",
        "trading_gaps",
        "volume_bars",
    ],
)
def test_high_partition_count_preserves_results(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(slices, "slice_limit", lambda spark, total_rows: 80)
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 80)
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_sql_definition(name, awkward_dir)
    )
