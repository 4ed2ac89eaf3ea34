"""Test late-arriving trades, retractions, restatements, corrections and the ticker master."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from barsmith import cli
from barsmith.functions.rules import STANDARD_RULES
from barsmith.listings import master
from barsmith.operators import bars
from barsmith.operators.flags import flag_trades
from barsmith.plans import amendments
from barsmith.plans.bar_tables import (
    append_trades,
    build_bars,
    create_bar_tables,
    get_active_rules,
)
from barsmith.quality import versions
from barsmith.storage import tables
from barsmith.storage.store import Store
from tests.builders import make_flagged_trades, make_df, trade
from tests.support import assert_same_rows, read_table_directly, count_rows_read

LATE_FILE_DATE = dt.date(2024, 2, 5)
ON_TIME_TRADES = [
    trade(f"{day} 10:00:30") for day in ("2023-12-29", "2024-01-02", "2024-01-03")
]
LATE_TRADES = [
    trade("2024-01-02 10:00:10", 99.0, file_date=LATE_FILE_DATE),
    trade("2024-01-04 10:00:00", 7.0, file_date=LATE_FILE_DATE),
]


def ingest_trades(store, trades, bar_tables=tables.ALL_BARS):
    create_bar_tables(store, bar_tables)
    with store.transaction() as txn:
        append_trades(txn, make_flagged_trades(store.spark, trades))


def assert_matches_full_rebuild(store, trades, rules=STANDARD_RULES):
    expected_trades_df = flag_trades(make_flagged_trades(store.spark, trades), rules)
    assert_same_rows(
        read_table_directly(store, tables.TRADES),
        tables.TRADES.conform(expected_trades_df),
    )
    for table in tables.ALL_BARS:
        expected_bars_df = bars.publish(build_bars(table, expected_trades_df, rules))
        assert_same_rows(
            bars.publish(read_table_directly(store, table)), expected_bars_df
        )


def test_late_trade_upsert_is_idempotent_and_skips_unaffected_partitions(spark, store):
    ingest_trades(store, ON_TIME_TRADES)
    december_files = store.files(tables.MINUTE_BARS, [202312])
    for _ in range(2):
        changes_df = amendments.upsert_trades(
            store, make_flagged_trades(spark, LATE_TRADES), "february"
        )

    actual = {(row.action, row.open, row["count"]) for row in changes_df.collect()}
    assert actual == {("update", 99.0, 2), ("insert", 7.0, 1)}
    assert store.files(tables.MINUTE_BARS, [202312]) == december_files
    assert_matches_full_rebuild(store, ON_TIME_TRADES + LATE_TRADES)


def test_retraction_reverts_delivery_in_all_tables(store):
    ingest_trades(store, ON_TIME_TRADES, [tables.DAILY_BARS])
    ingest_trades(store, LATE_TRADES)

    changes = amendments.retract_delivery(store, LATE_FILE_DATE).collect()
    assert {(row.day.day, row.action, row.high) for row in changes} == {
        (2, "update", 10.0),
        (4, "delete", None),
    }
    assert_matches_full_rebuild(store, ON_TIME_TRADES)

    version = store.commits.latest().version
    assert amendments.retract_delivery(store, LATE_FILE_DATE).collect() == []
    assert store.commits.latest().version == version


def test_rule_redefined_in_sql_applies_to_later_loads_and_retractions(spark, store):
    initial_trades = [
        *ON_TIME_TRADES,
        trade("2024-01-02 15:00:00", 50.0, conditions=[37]),
    ]
    later_trades = [
        trade(
            "2024-01-02 15:30:00", 60.0, conditions=[37], file_date=dt.date(2024, 1, 9)
        )
    ]
    ingest_trades(store, initial_trades)
    no_odd_lots = "array_contains(conditions, 37) IS NOT TRUE"
    cli.main([store.root, "redefine", "updateIntraday", no_odd_lots])
    ingest_trades(Store(spark, store.root), later_trades + LATE_TRADES)
    amendments.retract_delivery(Store(spark, store.root), LATE_FILE_DATE)
    assert_matches_full_rebuild(
        store,
        initial_trades + later_trades,
        STANDARD_RULES.also_excluding(intraday=[37]),
    )


def test_relaxed_rules_can_insert_bars(store):
    ingest_trades(
        store,
        [*ON_TIME_TRADES, trade("2024-01-05 18:00:00", conditions=[12])],
        [tables.DAILY_BARS],
    )
    unaffected_files = store.files(tables.TRADES, ["2024-01-02"])
    (row,) = amendments.restate(store, replace(STANDARD_RULES, day=())).collect()
    assert (row.day, row.action, row.old_count) == (dt.date(2024, 1, 5), "insert", None)
    assert store.read(tables.DAILY_BARS).count() == 4
    assert store.files(tables.TRADES, ["2024-01-02"]) == unaffected_files


def write_one_file_per_id(store, trades):
    """Write trades with one file per ID in each daily partition, ordered by ID."""
    with store.transaction() as txn:
        txn.append(
            tables.TRADES, make_flagged_trades(store.spark, trades), fragment_by="id"
        )


@pytest.mark.parametrize(
    ("odd_lot_in", "searched", "rewritten"), [(1, 1, 4), (4, 4, 4), (None, 4, 0)]
)
def test_restate_scans_rest_of_partition_only_if_first_file_has_no_flag_changes(
    spark, tmp_path, odd_lot_in, searched, rewritten
):
    store = Store(spark, f"{tmp_path}/odd [name] 100%")
    conditions = {
        trade_id: [37] if trade_id == odd_lot_in else [] for trade_id in (1, 2, 3, 4)
    }
    write_one_file_per_id(
        store,
        [
            trade("2024-01-02 10:00:00", id=trade_id, conditions=conditions[trade_id])
            for trade_id in conditions
        ],
    )
    rules = STANDARD_RULES.also_excluding(day=[37])

    assert (
        count_rows_read(spark, lambda: amendments.restate(store, rules))
        == searched + rewritten
    )
    flags = dict(store.read(tables.TRADES).select("id", "update_day").collect())
    assert flags == {trade_id: trade_id != odd_lot_in for trade_id in conditions}


def test_restate_detects_changes_in_any_file_with_nulls_and_duplicates(store):
    unchanged_trades = [
        trade("2024-01-05 10:00:00", id=1, conditions=[None]),
        trade("2024-01-05 10:00:01", None, id=2),
        trade("2024-01-05 10:00:02", id=3, time_ns=None),
    ]
    trades = [
        *unchanged_trades,
        *(trade(f"2024-01-0{day} 10:00:00", id=1) for day in (2, 3, 4)),
        *[trade("2024-01-01 11:00:00", id=1, conditions=[13], ticker=None)] * 2,
        *[trade("2024-01-02 11:00:00", 12.0, id=2, conditions=[None, 13])] * 2,
        trade("2024-01-03 11:00:00", None, id=2, conditions=[13]),
        trade("2024-01-04 11:00:00", id=2, conditions=[14]),
    ]
    write_one_file_per_id(store, trades)
    create_bar_tables(store, tables.ALL_BARS)
    unaffected_files = store.files(tables.TRADES, ["2024-01-05"])
    rules = STANDARD_RULES.also_excluding(day=[13], volume=[14])

    changes = amendments.restate(store, rules).collect()
    assert sorted(
        (row.day.day, row.ticker, row.action, row.old_count) for row in changes
    ) == [
        (1, None, "delete", 2),
        (2, "A", "update", 3),
    ]
    assert store.files(tables.TRADES, ["2024-01-05"]) == unaffected_files
    assert_matches_full_rebuild(store, trades, rules)


def test_restate_updates_rules_on_empty_store(store):
    assert (
        amendments.restate(store, STANDARD_RULES.also_excluding(day=[37])).collect()
        == []
    )
    assert 37 in get_active_rules(store).day


def test_cancellations_and_corrections_apply_to_matching_trades(spark, store):
    def make_report(trade_id, minute, price, correction=0, **fields):
        time = f"2024-01-02 10:{minute:02}:00"
        return trade(time, price, id=trade_id, correction=correction, **fields)

    reports = [
        *[make_report(1, 1, 10.0)] * 2,
        *[
            make_report(2, 2, 50.0),
            make_report(2, 2, 50.0, 8, file_date=LATE_FILE_DATE),
        ],
        *[make_report(3, 3, 60.0), make_report(3, 30, 60.0, 10)],
        *[make_report(4, 4, 11.0, 1), make_report(4, 40, 110.0, 12)],
        *[make_report(5, 5, 1.2), make_report(5, 5, 12.0, file_date=LATE_FILE_DATE)],
        make_report(6, 50, 70.0, 11),
        make_report(3, 0, 9.0, exchange=11),
        *[make_report(0, 6, 10.5), make_report(0, 7, 80.0, 7)],
    ]
    (summary,) = versions.rebuild_corrected_tape(
        store, make_flagged_trades(spark, reports)
    ).collect()

    tape = store.read(versions.RESOLVED_TRADES).orderBy("time_ns").collect()
    assert [(row.price, row.outcome, row.update_day) for row in tape] == [
        (9.0, "clean", True),
        (10.0, "clean", True),
        (50.0, "cancelled", False),
        (60.0, "cancelled", False),
        (11.0, "amended", True),
        (12.0, "amended", True),
        (10.5, "clean", True),
        (80.0, "cancelled", False),
        (70.0, "unmatched", False),
    ]
    assert (summary.reports, summary.amended, summary.cancelled, summary.unmatched) == (
        14,
        2,
        3,
        1,
    )
    assert (
        summary.open,
        summary.high,
        summary.low,
        summary.close,
        summary["count"],
    ) == (9.0, 12.0, 9.0, 10.5, 5)


def test_ticker_master_backfill_is_order_independent_and_resumable(spark, store):
    names = {1: "Old", 2: "Middle", 3: None}
    rows = [
        {"ticker": "A", "snapshot_date": dt.date(2024, 1, d), "name": names[d]}
        for d in names
    ]
    tickers_df = make_df(spark, "tickers", [*rows, {**rows[0], "ticker": "GONE"}])
    master.upsert(store, tickers_df.filter("name = 'Middle'"), "early batch")
    master.backfill(store, tickers_df)
    version = store.commits.latest().version
    master.backfill(store, tickers_df)

    assert store.commits.latest().version == version
    actual = master.read_ticker_master(store).collect()
    assert {
        (r.ticker, r.first_seen.day, r.last_seen.day, r.name, r.active) for r in actual
    } == {
        ("A", 1, 3, None, True),
        ("GONE", 1, 1, "Old", False),
    }
