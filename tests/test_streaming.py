"""Tests for streaming jobs with late-arriving data, restarts and batch replays."""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, unix_micros

from barsmith.operators.bars import (
    build_daily_bars,
    roll_up_to_daily,
    build_minute_bars,
    publish,
)
from barsmith.plans.ingest import TradeLoader
from barsmith.storage import tables
from barsmith.storage.store import Store
from barsmith.streaming import alerts, bars, board, dedupe, venues
from barsmith.streaming.bursts import BurstSessionizer
from barsmith.streaming.files import watch_trade_files
from barsmith.streaming.runner import StreamJob, read_trade_stream
from barsmith.streaming.state import find_overlapping_days, read_within_batch_bounds
from tests.builders import (
    TRADE_HEADER,
    make_arrow_table,
    make_flagged_trades,
    to_epoch_nanos,
    trade,
    make_trade_line,
    write_file,
)
from tests.support import assert_same_rows, get_physical_plan, count_rows_read


def send_batch(job: StreamJob, store: Store, *trades: dict) -> None:
    """Process the given trades as the job's next micro-batch."""
    batch_id = store.noted(job.name, {"batch": -1})["batch"] + 1
    job.apply(
        store, make_flagged_trades(store.spark, trades).select(*job.reads), batch_id
    )


def test_batch_replay_after_crash_is_idempotent(spark, store, tmp_path, monkeypatch):
    first_batch = [trade("2024-01-03 10:00:00"), trade("2024-01-02 10:00:30", 11.0)]
    second_batch = [
        trade("2024-01-02 10:00:00", 9.0),
        trade("2024-01-02 19:30:00", conditions=[12]),
    ]

    def run_stream(file_name, trades, mtime):
        pq.write_table(make_arrow_table("trades", trades), tmp_path / file_name)
        os.utime(tmp_path / file_name, (mtime, mtime))
        source = read_trade_stream(store, str(tmp_path))
        reopened_store = Store(spark, store.root)
        bars.LIVE_BARS_JOB.start(
            reopened_store, source, availableNow=True
        ).awaitTermination()

    def apply_and_crash(*args, original_apply=StreamJob.apply):
        original_apply(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamJob, "apply", apply_and_crash)
        run_stream("first.parquet", first_batch, mtime=1.7e9)
    assert store.read(tables.MINUTE_BARS).count() == 2
    run_stream("years-older.parquet", second_batch, mtime=1.5e9)

    trades = make_flagged_trades(spark, first_batch + second_batch)
    live_bars = bars.read_live_bars(store)
    expected_dfs = (
        build_minute_bars(trades),
        build_daily_bars(trades),
        roll_up_to_daily(build_minute_bars(trades)),
    )
    for table, expected in zip(tables.LIVE_BARS, expected_dfs):
        actual = live_bars.filter(col("table_name") == table.name).drop("table_name")
        assert_same_rows(actual, publish(expected))


def test_existing_store_rejects_new_checkpoint(spark, tmp_path):
    def run_stream(store_dir):
        store = Store(spark, f"{tmp_path}/{store_dir}")
        source = read_trade_stream(store, f"{tmp_path}/in")
        board.BOARD_JOB.start(store, source, availableNow=True).awaitTermination()

    (tmp_path / "in").mkdir()
    pq.write_table(
        make_arrow_table("trades", [trade("2024-01-03 10:00:00")]),
        tmp_path / "in/a.parquet",
    )
    run_stream("used")
    shutil.copytree(
        tmp_path / "used", tmp_path / "copy", ignore=shutil.ignore_patterns("_jobs")
    )
    with pytest.raises(RuntimeError, match="not this store's checkpoint"):
        run_stream("copy")


@pytest.mark.parametrize("table", [dedupe.UNIQUE_TRADES, alerts.SWING_MINUTE_BARS])
def test_batch_bounds_are_pushed_down_to_state_scan(spark, store, table):
    trades = make_flagged_trades(
        spark, [trade(f"2024-01-0{day} 10:00:00") for day in (2, 3)]
    )
    state_df = store.save(
        table, trades if table is dedupe.UNIQUE_TRADES else build_minute_bars(trades)
    )
    pruned_df = read_within_batch_bounds(
        store, table, state_df.filter("day = '2024-01-03'")
    )
    pushed_filters = re.search("PushedFilters: .*", get_physical_plan(pruned_df))[0]
    assert (
        "LessThanOrEqual(ticker,A)" in pushed_filters
        and "GreaterThanOrEqual(time" in pushed_filters
    )
    assert pruned_df.count() == len(pruned_df.inputFiles()) == 1


def test_consolidated_bar_is_published_then_retracted(store):
    job = bars.CONSOLIDATED_BARS_JOB

    def collect_bars():
        return [
            (row.close, row.n) for row in bars.read_consolidated_bars(store).collect()
        ]

    send_batch(job, store, trade("2024-01-02 11:00:00", 12.0, conditions=[37]))
    assert collect_bars() == []
    send_batch(job, store, trade("2024-01-02 10:00:00", 10.0))
    assert collect_bars() == [(10.0, 2)]
    send_batch(job, store, trade("2024-01-02 09:00:00", 0.0))
    assert collect_bars() == []


def test_bar_feed_revises_only_changed_bars(store):
    job = bars.BAR_FEED_JOB
    send_batch(
        job,
        store,
        trade("2024-01-02 10:00:30", 10.0),
        trade("2024-01-02 10:01:00", 20.0),
    )
    send_batch(job, store, trade("2024-01-02 10:00:10", 9.0))
    send_batch(
        job,
        store,
        trade("2024-01-02 10:00:50", 11.0),
        trade("2024-01-03 10:00:00", 30.0),
    )

    columns = ("publication", "revision", "status", "open", "close", "count")
    assert sorted(
        map(tuple, bars.read_bar_feed(store, 1).select(*columns).collect())
    ) == [
        (2, 2, "revised", 9.0, 10.0, 2),
        (3, 1, "provisional", 30.0, 30.0, 1),
        (3, 3, "revised", 9.0, 11.0, 3),
    ]
    assert all(
        "publication=3" in path for path in bars.read_bar_feed(store, 2).inputFiles()
    )


def test_deduplicates_across_batches_and_compacts_fragments(store):
    job = replace(dedupe.DEDUPE_JOB, max_fragments=2)
    original = trade("2024-01-02 10:00:00")
    send_batch(job, store, original, original)
    send_batch(
        job, store, {**original, "correction": 0, "id": 9}, {**original, "price": 10.5}
    )

    assert sorted(row.price for row in dedupe.read_unique_trades(store).collect()) == [
        10.0,
        10.5,
    ]
    assert store.fragments(dedupe.UNIQUE_TRADES) == {"2024-01-02": 1}


def test_late_trade_updates_previous_close_but_not_last_price(store):
    def collect_board_row():
        (row,) = board.read_board(store).collect()
        return row.last_price, row.day_volume, row.prev_close

    after_hours = trade("2024-01-04 18:00:00", 13.0, conditions=[12])
    send_batch(board.BOARD_JOB, store, trade("2024-01-05 10:00:00", 15.0), after_hours)
    assert collect_board_row() == (15.0, 100, None)
    send_batch(
        board.BOARD_JOB,
        store,
        trade("2024-01-02 15:00:00", 12.0),
        trade("2024-01-05 09:00:00"),
    )
    assert collect_board_row() == (15.0, 200, 12.0)
    send_batch(
        board.BOARD_JOB, store, trade("2024-01-08 08:00:00", 16.0, conditions=[12])
    )
    assert collect_board_row() == (16.0, 100, 15.0)


def test_detects_price_swing_across_batches_and_month_boundary(store):
    job = alerts.build_swing_alert_job()
    send_batch(job, store, trade("2024-02-01 00:01:00", 105.0))
    assert alerts.read_alerts(store).collect() == []
    send_batch(job, store, trade("2024-01-31 23:58:30", 100.0))
    send_batch(job, store, trade("2024-02-01 00:02:59", 101.0))

    start_ns = unix_micros("window_start") * 1000
    actual = alerts.read_alerts(store).select(start_ns, "count").collect()
    assert dict(actual) == {
        to_epoch_nanos("2024-01-31 23:57:00"): 2,
        to_epoch_nanos("2024-01-31 23:58:00"): 3,
    }


def test_bars_not_overlapping_stored_days_are_scanned_once(spark, store):
    job = alerts.build_swing_alert_job()

    def count_rows_scanned(day, *late_trades):
        trades = [trade(f"{day} 10:{minute:02}:00") for minute in range(20)]
        return count_rows_read(
            spark, lambda: send_batch(job, store, *trades, *late_trades)
        )

    assert count_rows_scanned("2024-01-02") == 20
    assert count_rows_scanned("2024-01-09") == 20
    # A late bar is re-read for the batch bounds and neighbouring bars, and triggers a scan of its stored day.
    assert count_rows_scanned("2024-01-05", trade("2024-01-02 10:00:00")) <= 20 + 3 + 20


@pytest.mark.parametrize(
    ("window_minutes", "times", "alert_count"),
    [
        (1, ("2024-01-02 10:00:00", "2024-01-02 10:00:59"), 1),
        (5, ("2024-01-02 23:59:00", "2024-01-03 00:02:00"), 2),
    ],
)
def test_swing_alerts_include_stored_bars_within_window(
    store, window_minutes, times, alert_count
):
    job = alerts.build_swing_alert_job(window_minutes)
    for time, price in zip(times, (100.0, 110.0)):
        send_batch(job, store, trade(time, price))
    actual = alerts.read_alerts(store).select("low", "high").collect()
    assert actual == [(100.0, 110.0)] * alert_count


def test_overlap_margin_under_24_hours_can_span_dst_start_day(spark, store):
    def make_minute_bars(*times):
        return build_minute_bars(make_flagged_trades(spark, map(trade, times)))

    table = alerts.SWING_MINUTE_BARS
    store.save(table, make_minute_bars("2024-03-09 23:59:00"))
    with store.transaction() as txn:
        write_result = txn.append(
            table, make_minute_bars("2024-03-11 00:00:00", "2024-03-12 00:00:00")
        )
        assert find_overlapping_days(write_result, dt.timedelta(hours=23)) == []
        margin = dt.timedelta(hours=23, minutes=1)
        assert find_overlapping_days(write_result, margin) == [dt.date(2024, 3, 11)]


def test_swing_alerts_count_duplicates_and_handle_nulls_and_empty_batches(store):
    job = alerts.build_swing_alert_job()
    time = "2024-01-02 10:00:00"
    null_ticker_trades = [trade(time, price, ticker=None) for price in (1.0, 2.0)]
    send_batch(job, store)
    send_batch(job, store, *[trade(time, 100.0)] * 2, *null_ticker_trades)
    send_batch(
        job, store, trade(time, None), trade(time, -1.0), trade(time, 500.0, None)
    )
    send_batch(job, store, trade(time, 100.0), trade(time, 110.0, conditions=[None]))

    actual = (
        alerts.read_alerts(store)
        .groupBy("ticker", "low", "high", "volume")
        .count()
        .collect()
    )
    assert set(map(tuple, actual)) == {
        ("A", 100.0, 110.0, 400, 5),
        (None, 1.0, 2.0, 200, 5),
    }


def test_late_trade_merges_two_bursts_across_midnight(store):
    sessionizer = BurstSessionizer()
    send_batch(
        sessionizer.job,
        store,
        trade("2024-01-02 23:59:20"),
        trade("2024-01-03 00:00:20.000000999"),
    )
    assert [row["count"] for row in sessionizer.read(store).collect()] == [1, 1]
    send_batch(
        sessionizer.job,
        store,
        trade("2024-01-02 23:59:50"),
        trade("2024-01-03 00:00:50.000001"),
    )
    assert sorted(row["count"] for row in sessionizer.read(store).collect()) == [1, 3]


def test_venue_dictionary_reloads_only_after_refresh_interval(store, tmp_path):
    seconds = 0
    dictionary = venues.VenueDictionary(f"{tmp_path}/venues.csv", now=lambda: seconds)
    job = venues.build_labelling_job(dictionary)
    for seconds, row in (
        (0, "10,First"),
        (299, "10,Second"),
        (300, "10,Third"),
        (600, "ten,Bad"),
    ):
        write_file(tmp_path / "venues.csv", ["id,name", row])
        send_batch(job, store, trade("2024-01-02 10:00:00", id=seconds))

    venue_by_trade_id = dict(
        store.read(venues.LABELLED_TRADES).select("id", "name").collect()
    )
    assert venue_by_trade_id == {0: "First", 299: "First", 300: "Third", 600: "Third"}


def test_file_watcher_and_backfill_share_ingestion_ledger(store, tmp_path):
    loader = TradeLoader(store, str(tmp_path))
    write_file(tmp_path / "2023-01-04.csv.zst", [TRADE_HEADER, make_trade_line(id=1)])
    loader.backfill()
    write_file(
        tmp_path / "2023-01-03 b.csv.zst",
        ["time|tape|exchange|id", "5|1|4|2", "5|9|4|3"],
    )
    write_file(tmp_path / "2099-01-01.csv.zst", [TRADE_HEADER, make_trade_line(id=4)])
    watch_trade_files(loader, availableNow=True).awaitTermination()
    loader.backfill()

    assert sorted(row.id for row in store.read(tables.TRADES).collect()) == [1, 2]
    (quarantined_row,) = store.read(tables.TRADE_QUARANTINE).collect()
    assert tuple(quarantined_row) == ("2023-01-03 b.csv.zst", 3, "tape", "5|9|4|3")
