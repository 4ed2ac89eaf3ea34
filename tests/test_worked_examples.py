"""Tests that check jobs against hand-calculated results, independently of their SQL definitions."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from barsmith.analytics import (
    daily,
    intraday,
    market,
    microstructure,
    momentum,
    resampling,
)
from barsmith.listings import queries as listings
from barsmith.listings import shares
from barsmith.operators.bars import build_daily_bars, build_minute_bars
from barsmith.quality import prices, versions
from tests.builders import (
    NANOS_PER_SECOND,
    make_flagged_trades,
    make_df,
    to_epoch_nanos,
    trade,
)
from tests.support import sample_dir


def january_date(day: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(day - 1)


def make_trade_at(time_of_day: str, *args, **fields) -> dict:
    return trade(f"2024-01-02 {time_of_day}", *args, **fields)


def make_closing_trades(ticker: str, price_by_day: dict[int, float]) -> list[dict]:
    return [
        trade(f"{january_date(d)} 12:00:00", p, ticker=ticker)
        for d, p in price_by_day.items()
    ]


def make_snapshot(ticker: str, day: int, share_count: float, **fields) -> dict:
    share_fields = {"share_class_shares_outstanding": share_count}
    return {
        "ticker": ticker,
        "snapshot_date": january_date(day),
        **share_fields,
        **fields,
    }


def returns_of(spark: SparkSession, trades: list[dict]) -> DataFrame:
    return daily.daily_returns(build_daily_bars(make_flagged_trades(spark, trades)))


def assert_rows(actual: DataFrame, columns: str, expected: list[tuple]) -> None:
    rows = sorted(map(tuple, actual.select(columns.split()).collect()))
    assert rows == [pytest.approx(row) for row in expected]


def test_security_returns_align_split_with_price_jump_and_span_ticker_change(spark):
    trades = make_closing_trades(
        "OLD", {2: 100, 3: 102, 4: 25.5, 5: 26.01}
    ) + make_closing_trades("NEW", {8: 26.01})
    snapshots = [make_snapshot("OLD", 1, 1e6), make_snapshot("NEW", 7, 4e6)]
    tickers = make_df(
        spark, "tickers", [row | {"composite_figi": "F"} for row in snapshots]
    )
    assert_rows(
        shares.compute_security_returns(
            build_daily_bars(make_flagged_trades(spark, trades)), tickers
        ),
        "day ticker split_ratio daily_return",
        [
            (january_date(3), "OLD", 1, 0.02),
            (january_date(4), "OLD", 4, 0),
            (january_date(5), "OLD", 1, 0.02),
            (january_date(8), "NEW", 1, 0),
        ],
    )


def test_splits_in_sample_data_do_not_cause_return_spikes(spark):
    returns = listings.security_returns(spark, sample_dir("sf0.01"))
    split_day_returns = [
        row.daily_return for row in returns.where("split_ratio <> 1").collect()
    ]
    assert split_day_returns and max(map(abs, split_day_returns)) < 0.05


def test_bar_versions(spark):
    trades = [
        make_trade_at("10:00:00", 10),
        make_trade_at("09:45:00", 13, 200, file_date=january_date(5)),
    ]
    assert_rows(
        versions.build_daily_bar_versions(make_flagged_trades(spark, trades)),
        "known_from known_to open close vwap",
        [
            (january_date(2), january_date(5), 10, 10, 10),
            (january_date(5), None, 13, 10, 12),
        ],
    )


def test_cancellation_overrides_corrections_and_latest_correction_applies(spark):
    trades = [
        make_trade_at("10:00:00", id=1),
        make_trade_at("10:00:00", id=2, correction=1),
        make_trade_at("10:00:00", id=3),
    ]
    notices = [
        make_trade_at("11:00:00", id=1, correction=10),
        make_trade_at("12:00:00", 7, id=1, correction=12),
    ]
    notices += [
        make_trade_at("12:00:00", 9, id=2, correction=12),
        make_trade_at("11:00:00", 8, id=2, correction=12),
    ]
    notices += [make_trade_at("11:00:00", id=3, correction=11, exchange=11)]
    assert_rows(
        versions.apply_notices(
            make_flagged_trades(spark, trades),
            make_df(spark, "trade_corrections", notices),
        ),
        "id outcome price update_day",
        [(1, "cancelled", 10, False), (2, "amended", 9, True), (3, "clean", 10, True)],
    )


def test_clean_bars_exclude_price_outlier(spark):
    trades = [
        make_trade_at(f"10:00:0{n}", price)
        for n, price in enumerate([10, 10.2, 10, 99, 10, 9.8, 10])
    ]
    clean_bars = prices.TickFilter().clean_daily_bars(
        make_flagged_trades(spark, trades)
    )
    assert_rows(clean_bars, "high low vwap count", [(10.2, 9.8, 10, 6)])


def test_block_impact(spark):
    trades = [
        make_trade_at("09:59:00", 10),
        make_trade_at("10:00:00", 10.5, 10_000),
        make_trade_at("10:01:00", 11),
    ]
    trades += [make_trade_at("10:05:00", 12), make_trade_at("10:05:00.000000001", 50)]
    actual = microstructure.block_impact(make_flagged_trades(spark, trades))
    assert_rows(actual, "price_before price_1m price_5m impact", [(10, 11, 12, 0.2)])


def test_out_of_sequence_trade_updates_last_sale_only_when_first(spark):
    trades = [
        make_trade_at("09:00:00", 1, conditions=[32]),
        make_trade_at("10:00:00", 2),
    ]
    trades += [
        make_trade_at("11:00:00", 3, conditions=[32]),
        make_trade_at("12:00:00", 4, conditions=[37]),
    ]
    assert_rows(
        intraday.compute_last_sale(make_flagged_trades(spark, trades)),
        "last_price updates",
        [(2, 2)],
    )


def test_sector_index(spark):
    trades = make_closing_trades("BIG", {2: 10, 3: 11, 4: 11}) + make_closing_trades(
        "SMALL", {2: 10, 3: 9, 4: 13.2}
    )
    snapshots = [
        make_snapshot("BIG", 1, 300, sic_code=2834),
        make_snapshot("SMALL", 1, 100, sic_code=2800),
    ]
    assert_rows(
        shares.compute_sector_index(
            returns_of(spark, trades), make_df(spark, "tickers", snapshots)
        ),
        "day sector members sector_return index_level",
        [(january_date(3), 28, 2, 0.05, 105), (january_date(4), 28, 2, 0.1, 115.5)],
    )


def test_rsi_and_atr_after_consecutive_gains_and_one_loss(spark):
    trades = make_closing_trades(
        "A", {day: 100 + day for day in range(1, 16)} | {16: 102}
    )
    actual = daily.compute_rsi_and_atr(
        build_daily_bars(make_flagged_trades(spark, trades))
    )
    assert_rows(
        actual,
        "day rsi atr",
        [(january_date(15), 100, 1), (january_date(16), 50, 26 / 14)],
    )


def test_resampling_forward_fills_pre_market_price(spark):
    filled_bars = resampling.build_forward_filled_bars(
        make_flagged_trades(
            spark, [make_trade_at("08:00:00", 9), make_trade_at("09:44:59", 10, 7)]
        )
    )
    rows = [
        tuple(row)
        for row in filled_bars.sort("time")
        .select("close", "volume", "filled")
        .collect()
    ]
    assert rows == [(9, 0, True)] * 2 + [(10, 7, False)] + [(10, 0, True)] * 75


def test_drawdown(spark):
    trades = make_closing_trades("A", {1: 8, 2: 10, 3: 10, 4: 6, 5: 9, 6: 10, 7: 7})
    assert_rows(
        daily.compute_max_drawdown(
            build_daily_bars(make_flagged_trades(spark, trades))
        ),
        "max_drawdown peak_day trough_day recovery_day",
        [(0.4, january_date(2), january_date(4), january_date(6))],
    )


def test_large_trade_skips_volume_bar_numbers(spark):
    trades = [
        make_trade_at(f"10:00:0{n}", 10, size)
        for n, size in enumerate([4000, 12_000, 3000, 1000, 1])
    ]
    actual = resampling.volume_bars(make_flagged_trades(spark, trades))
    assert_rows(actual, "bar_no volume", [(0, 16_000), (3, 4000), (4, 1)])


def test_order_flow_forward_fills_trade_side_across_minutes(spark):
    trades = [
        make_trade_at("10:00:00", 10, 1),
        make_trade_at("10:00:30", 11, 20),
        make_trade_at("10:01:00", 11, 300),
    ]
    assert_rows(
        microstructure.order_flow(
            make_flagged_trades(spark, [*trades, make_trade_at("10:01:30", 9, 50)])
        ),
        "buy_volume sell_volume unsigned_volume net_flow",
        [(20, 0, 1, 20), (300, 50, 0, 270)],
    )


@pytest.mark.parametrize(("bid", "ask"), [(10, 10.01), (5e10, 50_000_000_000.01)])
def test_one_cent_bid_ask_bounce_implies_two_cent_spread(spark, bid, ask):
    trades = [
        make_trade_at(f"10:00:{n:02}", price) for n, price in enumerate([bid, ask] * 6)
    ]
    actual = microstructure.implied_spread(make_flagged_trades(spark, trades))
    assert_rows(actual, "triples spread", [(10, 0.02)])


@pytest.mark.parametrize("spans", [(3, 10, 16), (5, 35, 5), (1, 2, 2)])
def test_macd_with_short_or_equal_spans_matches_pandas_over_full_day(spark, spans):
    closes = pd.Series([10.0 + minute % 7 for minute in range(1440)])
    midnight_ns = to_epoch_nanos("2024-01-02 00:00:00")
    trades = [
        trade(midnight_ns + minute * 60 * NANOS_PER_SECOND, price)
        for minute, price in closes.items()
    ]
    actual = (
        intraday.compute_macd(
            build_minute_bars(make_flagged_trades(spark, trades)), *spans
        )
        .sort("time")
        .toArrow()
    )

    fast_ema, slow_ema = (
        closes.ewm(span=span, adjust=False).mean() for span in spans[:2]
    )
    signal = (fast_ema - slow_ema).ewm(span=spans[2], adjust=False).mean()
    assert actual["macd"].to_numpy() == pytest.approx(fast_ema - slow_ema, abs=1e-10)
    assert actual["signal"].to_numpy() == pytest.approx(signal, abs=1e-10)


def test_momentum_portfolios_swap_holdings_when_signals_cross(spark):
    rising_trades = make_closing_trades(
        "UP", {1: 10, 8: 20, 15: 20, 16: 10, 22: 10, 23: 12}
    )
    flat_trades = make_closing_trades("FLAT", {1: 10, 8: 10, 15: 10, 16: 11})
    holdings = momentum.build_weekly_holdings(
        build_daily_bars(make_flagged_trades(spark, rising_trades + flat_trades)), 1, 2
    )
    assert_rows(
        momentum.compute_portfolio_performance(holdings),
        "week_start quintile week_return turnover equity",
        [
            (january_date(15), 1, 0.1, 1, 1.1),
            (january_date(15), 3, -0.5, 1, 0.5),
            (january_date(22), 1, 0.2, 1, 1.32),
            (january_date(22), 3, 0, 1, 0.5),
        ],
    )


def test_daily_return_spans_date_gap_and_decomposes_into_overnight_and_intraday(spark):
    post_gap_trades = [
        trade("2024-01-09 09:30:00", 11),
        trade("2024-01-09 15:00:00", 13.2),
    ]
    assert_rows(
        returns_of(spark, make_closing_trades("A", {2: 10, 5: -1}) + post_gap_trades),
        "prev_day daily_return overnight_return open_close_return",
        [(january_date(2), 0.32, 0.1, 0.2)],
    )


def test_moving_averages_and_bands_are_null_until_window_is_full(spark):
    daily_bars = build_daily_bars(
        make_flagged_trades(spark, make_closing_trades("A", {2: 10, 3: 14, 4: 12}))
    )
    assert_rows(
        daily.compute_moving_average_bands(daily_bars, short=2, long=3),
        "day sma2 sma3 upper_band lower_band",
        [
            (january_date(2), None, None, None, None),
            (january_date(3), 12, None, 16, 8),
            (january_date(4), 13, 12, 15, 11),
        ],
    )


def test_unusual_volume_includes_exactly_three_times_trailing_average(spark):
    size_by_day = {2: 100, 3: 300, 4: 600, 5: 1349}
    trades = [
        trade(f"{january_date(day)} 12:00:00", size=size)
        for day, size in size_by_day.items()
    ]
    actual = daily.detect_unusual_volume(
        build_daily_bars(make_flagged_trades(spark, trades)), lookback=2
    )
    assert_rows(actual, "day average_volume ratio", [(january_date(4), 200, 3)])


def test_beta_is_two_for_only_mover_in_two_ticker_market(spark):
    trades = make_closing_trades("MOVER", {2: 100, 3: 110, 4: 99, 5: 118.8})
    trades += make_closing_trades("FLAT", dict.fromkeys(range(2, 6), 10))
    assert_rows(
        daily.compute_rolling_beta(returns_of(spark, trades), span=3),
        "ticker day beta alpha",
        [("FLAT", january_date(5), 0, 0), ("MOVER", january_date(5), 2, 0)],
    )


def test_top_movers_break_ties_by_ticker(spark):
    trades = make_closing_trades("UP", {2: 10, 3: 12}) + make_closing_trades(
        "TIED", {2: 20, 3: 24}
    )
    actual = market.rank_top_movers(
        returns_of(spark, trades + make_closing_trades("DOWN", {2: 10, 3: 9})), places=1
    )
    expected = [("active", "DOWN"), ("gainers", "TIED"), ("losers", "DOWN")]
    assert_rows(actual, "board ticker", expected)


def test_advance_decline_line_is_cumulative(spark):
    trades = make_closing_trades(
        "UP", {2: 10, 3: 11, 4: 12, 5: 13}
    ) + make_closing_trades("DIP", {2: 10, 3: 9, 4: 9, 5: 10})
    assert_rows(
        market.compute_market_breadth(returns_of(spark, trades)),
        "day advancers decliners unchanged ad_line",
        [
            (january_date(3), 1, 1, 0, 0),
            (january_date(4), 1, 0, 1, 1),
            (january_date(5), 2, 0, 0, 3),
        ],
    )


def test_most_liquid_ticker_ranks_first(spark):
    trades = make_closing_trades("THIN", {2: 10, 3: 20}) + make_closing_trades(
        "WIDE", {2: 100, 3: 80}
    )
    assert_rows(
        market.compute_liquidity_deciles(returns_of(spark, trades), min_returns=1),
        "place ticker illiquidity decile",
        [(1, "WIDE", 0.2 / 8000, 1), (2, "THIN", 1 / 2000, 6)],
    )


def test_trade_mix_excludes_official_prints(spark):
    trades = [
        make_trade_at("10:00:00", 10, 50, trf=201),
        make_trade_at("10:00:01", 10, 20, conditions=[37]),
    ]
    trades += [
        make_trade_at("17:00:00", 10, 30, conditions=[12, 37]),
        make_trade_at("16:00:00", conditions=[15]),
    ]
    assert_rows(
        market.compute_monthly_trade_mix(make_flagged_trades(spark, trades)),
        "level volume off_exchange_share odd_lot_share extended_share",
        [(level, 100, 0.5, 0.5, 0.3) for level in ("all", "month", "ticker")],
    )
