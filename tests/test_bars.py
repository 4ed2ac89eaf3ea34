"""Test bars against hand-calculated values and verify merge invariants."""

from __future__ import annotations

import datetime as dt
import json
import re
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsmith.analytics.daily import daily_returns
from barsmith.operators import bars
from barsmith.operators.export import format_for_export
from barsmith.plans import export
from barsmith.plans.rebuild import rebuild
from barsmith.plans.views import read_bars, read_between, register_views
from barsmith.sources.datasets import read_trades
from barsmith.storage import tables
from barsmith.storage.store import Store
from tests.builders import (
    NANOS_PER_SECOND,
    TRADE_HEADER,
    make_flagged_trades,
    to_epoch_nanos,
    trade,
    write_file,
)
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_physical_plan,
    read_table_directly,
)

# Synthetic trades covering nanosecond ties, excluded conditions, zero price and size, and DST.
TRADES = """\
1|1|101|A|2024-01-02 09:29:30.000000000|||9.5|100|[12]|0|11|
2|1|102|A|2024-01-02 09:30:00.000000002|||10.25|200|[]|0|10|
3|1|103|A|2024-01-02 09:30:00.000000001|2024-01-02 09:29:59.999999000||10|100|[14,41]|0|10|
4|1|104|A|2024-01-02 09:30:10.000000000||2024-01-02 09:30:09.500000000|11|10|[37]|0|4|Nasdaq
5|1|105|A|2024-01-02 09:30:20.000000000|||50|100|[]|1|10|
6|1|106|A|2024-01-02 09:30:30.000000000|||12|500|[16]|0|10|
8|1|108|A|2024-01-02 09:30:59.999999999|||10.5|100|[]|0|10|
7|1|107|A|2024-01-02 09:30:59.999999999|||10.75|100|[]|0|10|
9|1|109|A|2024-01-02 09:31:00.000000000|||10.4|50|[37]|0|19|
10|1|110|A|2024-01-02 09:32:00.000000000|||10.6|100|[40]|0|19|
11|1|111|A|2024-01-02 19:30:00.000000000|||10.1|100|[13]|0|11|
12|1|112|A|2024-01-02 19:59:00.000000000|||10.2|300|[12]|0|11|
13|3|113|Z|2024-01-02 10:00:00.000000000|||0|100|[]|0|12|
14|3|114|Z|2024-01-02 10:00:01.000000000|||5|100|[]|0|12|
15|3|115|Z|2024-01-02 10:01:00.000000000|||5.5|0|[]|0|12|
16|2|18446744073709551615|D|2024-03-11 00:30:00.000000000|||2|4000000000|[]|0|62|
17|2|117|D|2024-03-11 00:30:01.000000000|||3|4000000000|[]|0|62|
18|2|118|D|2024-11-03 23:30:00.000000000|||4|1|[]|0|11|"""

EXPECTED = {
    "agg1m": """
        A 01-02 09:29 9.5 9.5 9.5 9.5 100 9.5 1
        A 01-02 09:30 10 11 10 10.5 510 10.3627 5
        A 01-02 09:31 10.4 10.4 10.4 10.4 50 10.4 1
        A 01-02 19:30 10.1 10.1 10.1 10.1 100 10.1 1
        A 01-02 19:59 10.2 10.2 10.2 10.2 300 10.2 1
        D 03-11 00:30 2 3 2 3 8e+09 2.5 2
        D 11-03 23:30 4 4 4 4 1 4 1
        Z 01-02 10:00 5 5 5 5 100 5 1""",
    "agg1d": """
        A 01-02 00:00 10 11 10 10.1 660 10.3258 7
        D 03-11 00:00 2 3 2 3 8e+09 2.5 2
        D 11-03 00:00 4 4 4 4 1 4 1
        Z 01-02 00:00 5 5 5 5 100 5 1""",
    "agg1d_intra": """
        A 01-02 00:00 9.5 11 9.5 10.2 1060 10.2123 9
        D 03-11 00:00 2 3 2 3 8e+09 2.5 2
        D 11-03 00:00 4 4 4 4 1 4 1
        Z 01-02 00:00 5 5 5 5 100 5 1""",
    "agg1m_cons": """
        A 01-02 09:29 9.5 9.5 9.5 9.5 100 9.5 1
        A 01-02 09:30 10 50 10 10.5 610 14.6712 7
        A 01-02 09:32 10.6 10.6 10.6 10.6 100 10.6 1
        A 01-02 19:30 10.1 10.1 10.1 10.1 100 10.1 1
        A 01-02 19:59 10.2 10.2 10.2 10.2 300 10.2 1
        D 03-11 00:30 2 3 2 3 8e+09 2.5 2
        D 11-03 23:30 4 4 4 4 1 4 1
        Z 01-02 10:01 5.5 5.5 5.5 5.5 0 - 1""",
    "agg1d_cons": """
        A 01-02 00:00 9.5 50 9.5 10.2 1260 13.0028 12
        D 03-11 00:00 2 3 2 3 8e+09 2.5 2
        D 11-03 00:00 4 4 4 4 1 4 1""",
}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    write_file(
        input_dir / "trades/2024-11-03.csv.zst", [TRADE_HEADER, *TRADES.splitlines()]
    )
    write_file(input_dir / "tickers/2024-01-02.csv", ["ticker,name", "A,Acme"])
    store = Store.scratch(spark)
    # Seed the store with stale data that the rebuild must remove.
    store.save(
        tables.MINUTE_BARS,
        bars.build_minute_bars(
            make_flagged_trades(spark, [trade("2020-01-02 10:00:00")])
        ),
    )
    rebuild(store, f"{input_dir}/trades", f"{input_dir}/tickers", consolidated=True)
    register_views(store)
    return store


@pytest.mark.parametrize("view", EXPECTED)
def test_rebuilt_bars_match_hand_calculated_values(built, view):
    def format_bar(row):
        start = row.time.astimezone(ZoneInfo("America/New_York")).strftime(
            "%m-%d %H:%M"
        )
        return " ".join(
            [row.ticker, start, *("-" if x is None else f"{x:g}" for x in row[2:9])]
        )

    lines = sorted(map(format_bar, built.spark.table(view).collect()))
    assert lines == [line.strip() for line in EXPECTED[view].strip().splitlines()]


def test_rebuild_produces_compacted_tables(built):
    assert [
        set(built.fragments(table).values()) for table in tables.MARKET_DATA_TABLES
    ] == [{1}] * 7
    assert_same_rows(
        read_table_directly(built, tables.MINUTE_BARS), built.read(tables.MINUTE_BARS)
    )


def test_rebuild_from_missing_directory_leaves_store_unchanged(built, tmp_path):
    version = built.commits.latest().version
    with pytest.raises(FileNotFoundError):
        rebuild(built, f"{tmp_path}/absent", str(tmp_path))
    assert built.commits.latest().version == version


def test_exports_single_ticker(built):
    exported = [tuple(row) for row in export.read_formatted_bars(built, "A").collect()]
    assert ("610", "14.6712", "10", "10.5", "50", "10", 1704205800000, 7) in exported
    assert [row.vwap for row in export.read_formatted_bars(built, "Z").collect()] == [
        "null"
    ]


def test_export_overwrites_previous_output_and_prunes_files_by_ticker(built):
    export.export_all(built, tables.DAILY_BARS)
    export.export_all(built, bars_per_bucket=1)
    all_bars_df = export.read_export(built)
    ticker_bars_df = export.read_export(built, "A")

    assert (
        all_bars_df.count()
        == read_table_directly(built, export.BAR_EXPORT).count()
        == 8
    )
    assert_same_rows(ticker_bars_df, all_bars_df.filter("ticker = 'A'"))
    assert set(ticker_bars_df.inputFiles()) < set(all_bars_df.inputFiles())


def test_exported_json_is_sorted_by_ticker_and_time(spark, store, awkward_dir):
    stored_df = store.save(
        tables.MINUTE_BARS, bars.build_minute_bars(read_trades(spark, awkward_dir))
    )
    export.export_all(store)
    files = sorted(
        path.removeprefix("file://") for path in export.read_export(store).inputFiles()
    )
    exported = [
        json.loads(line)
        for path in files
        for line in Path(path).read_bytes().splitlines()
    ]
    sort_keys = [(bar["ticker"], bar["time_ms"]) for bar in exported]
    assert len(sort_keys) == stored_df.count() and sort_keys == sorted(sort_keys)


def test_date_range_read_prunes_partitions(built):
    date_range = dt.datetime(2024, 3, 12), dt.datetime(2024, 11, 4)
    bars_df = read_between(built, tables.MINUTE_BARS, *date_range)
    assert [row.close for row in bars_df.collect()] == [4.0]
    assert not any("month=202401" in path for path in bars_df.inputFiles())
    trades_df = read_between(built, tables.TRADES, *date_range)
    assert [row.price for row in trades_df.collect()] == [4.0] and len(
        trades_df.inputFiles()
    ) == 1


@pytest.mark.parametrize(
    ("table", "partition", "rows"),
    [("trades", "2024-01-02", 5), ("agg1m", "202401", 0)],
)
def test_sql_time_range_query_prunes_partitions(built, table, partition, rows):
    start, stop = (
        f"TIMESTAMP '2024-01-02 09:{mm_ss} America/New_York'"
        for mm_ss in ("30:10", "31:00")
    )
    result_df = built.spark.sql(f"SELECT * FROM {table}_between({start}, {stop})")
    plan = get_physical_plan(result_df)
    assert re.search(f"PartitionFilters: .*>= {partition}.*<= {partition}", plan)
    assert re.search(r"PushedFilters: .*LessThan\(time", plan)
    assert result_df.count() == rows


def test_daily_returns_are_computed_from_stored_bars(spark, store, awkward_dir):
    store.save(
        tables.DAILY_BARS, bars.build_daily_bars(read_trades(spark, awkward_dir))
    )
    returns_df = daily_returns(read_bars(store, tables.DAILY_BARS))
    expected = run_sql_definition("daily_returns", awkward_dir)
    assert_same_rows(returns_df.select(expected.column_names), expected)
    assert all("/agg1d/" in path for path in returns_df.inputFiles())


def test_vwap_is_accurate_across_price_precisions_and_magnitudes(spark):
    prices = {"fine": [1e-9, 3e-9], "third": [1 / 3, 2 / 3], "vast": [1e30, 3e30]}
    trades = [
        trade("2024-01-02 10:00:00", price, 2**32 - 1, ticker=ticker)
        for ticker, pair in prices.items()
        for price in pair
    ]
    actual = dict(
        bars.build_minute_bars(make_flagged_trades(spark, trades))
        .select("ticker", "vwap")
        .collect()
    )
    assert actual == pytest.approx(
        {"fine": 2e-9, "third": 0.5, "vast": 2e30}, rel=1e-14, abs=0
    )


def test_exported_vwap_rounds_ties_exactly_for_prices_in_billions(spark):
    prices = {
        "down": 5_000_000_000.00025,
        "up": 5_000_000_000.00035,
        "far": 70_000_000_000.00005,
    }
    trades = [
        trade("2024-01-02 10:00:00", price, ticker=ticker)
        for ticker, price in prices.items()
    ]
    exported_df = format_for_export(
        bars.build_minute_bars(make_flagged_trades(spark, trades)), "ticker"
    )
    actual = dict(exported_df.select("ticker", "vwap").collect())
    assert actual == {
        "down": "5000000000.0002",
        "up": "5000000000.0004",
        "far": "70000000000",
    }


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.builds(
            trade,
            st.integers(-2, 2).map(
                lambda step: to_epoch_nanos("2024-01-03 00:00:00")
                + step * 40 * NANOS_PER_SECOND
            ),
            st.sampled_from([0.0, -1.5, 0.1, 0.2, 10.01]),
            st.sampled_from([0, 1, 300, 2**32 - 1]),
            sequence_number=st.integers(0, 2),
            conditions=st.sampled_from([None, [], [37], [16]]),
            id=st.integers(0, 3),
        ),
        min_size=12,
    )
)
def test_merged_partial_bars_exactly_match_full_aggregation(spark, rows):
    trades_df = make_flagged_trades(spark, rows)
    expected_df = bars.build_consolidated_daily_bars(trades_df)
    partial_dfs = [
        bars.build_consolidated_daily_bars(trades_df.filter(predicate))
        for predicate in ("id < 2", "id >= 2")
    ]
    merged_df = bars.merge(
        partial_dfs[1].unionByName(partial_dfs[0]), ["ticker", "time"]
    )
    assert set(bars.publish(merged_df).collect()) == set(
        bars.publish(expected_df).collect()
    )
