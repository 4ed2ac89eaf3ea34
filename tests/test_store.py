"""Tests for atomic transactions, file layout and compaction."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import GroupedData
from pyspark.sql.functions import expr, rand

from barsmith.operators import bars
from barsmith.plans.compaction import compact
from barsmith.plans.inventory import collect_row_counts, totals_by_partition
from barsmith.plans.queries import compact_tables
from barsmith.storage import tables
from barsmith.storage.commits import RETIRED_DIR
from barsmith.storage.files import Folder
from barsmith.storage.store import Store, Table
from barsmith.workspace import get_shared_folder
from tests.builders import make_arrow_table, make_flagged_trades, trade
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_table_directly,
    count_rows_read,
    session_settings,
)

NUMBERS_TABLE = Table(
    "numbers", "id bigint, tens int", ("id",), "tens", lambda: expr("id div 10")
)
OTHERS_TABLE = Table("others", "id bigint", ("id",))


def ids(df):
    return sorted(row.id for row in df.collect())


def read_data_files(store, table):
    root = Path(store.root.removeprefix("file:"))
    return [pq.ParquetFile(root / name).read() for name in store.files(table)]


def test_partition_overwrite_removes_old_rows_and_preserves_other_partitions(
    spark, tmp_path
):
    root = f"{tmp_path}/odd [name] 100%"
    store = Store(spark, root)
    store.save(NUMBERS_TABLE, spark.range(30))
    with store.transaction() as txn:
        txn.replace(NUMBERS_TABLE, spark.range(15, 17), partitions=[1, 2])

    assert ids(Store(spark, root).read(NUMBERS_TABLE)) == [*range(10), 15, 16]
    assert ids(read_table_directly(store, NUMBERS_TABLE)) == [*range(10), 15, 16]
    non_table_files = [
        name for name in store.folder.files() if not name.startswith("numbers/")
    ]
    assert non_table_files == [store.commits.latest().file_name]


def test_files_from_previous_run_are_retired_not_deleted(spark, store):
    store.save(OTHERS_TABLE, spark.range(3))
    Store(spark, store.root).save(OTHERS_TABLE, spark.range(7, 9))
    assert ids(read_table_directly(store, OTHERS_TABLE)) == [7, 8]
    assert ids(
        spark.read.parquet(f"{store.root}/{RETIRED_DIR}/{OTHERS_TABLE.name}")
    ) == [0, 1, 2]


def test_failed_write_rolls_back_transaction(spark, store):
    with pytest.raises(PySparkException), store.transaction() as txn:
        txn.append(NUMBERS_TABLE, spark.range(5))
        txn.append(OTHERS_TABLE, spark.range(1).selectExpr("1 div id AS id"))
        txn.note("job")
    assert store.read(NUMBERS_TABLE).collect() == []
    assert not store.noted("job") and store.folder.files() == []


def test_concurrent_write_conflict_fails_without_side_effects(spark, store):
    with pytest.raises(RuntimeError, match="another job"), store.transaction() as txn:
        txn.append(OTHERS_TABLE, spark.range(9))
        Store(spark, store.root).save(OTHERS_TABLE, spark.range(3))
    assert ids(read_table_directly(store, OTHERS_TABLE)) == [0, 1, 2]


def test_staged_files_are_deleted_when_transaction_ends(spark, store):
    with store.transaction() as txn:
        staged_path = Path(
            txn.stage(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert staged_path.exists()
    assert not staged_path.exists()


def test_writes_sort_within_files_and_compaction_sorts_across_files(spark, store):
    for start in (0, 1):
        with store.transaction() as txn:
            txn.append(
                NUMBERS_TABLE, spark.range(start, 20, 2).orderBy(rand(1)).repartition(3)
            )
    assert all(
        file["id"].equals(file["id"].sort())
        for file in read_data_files(store, NUMBERS_TABLE)
    )

    compact(store, [NUMBERS_TABLE])
    compacted_files = read_data_files(store, NUMBERS_TABLE)
    assert len(compacted_files) == 2
    assert sum((file["id"].to_pylist() for file in compacted_files), []) == list(
        range(20)
    )


@pytest.mark.parametrize("moves_before_the_stop", [0, 1, 2, 3])
def test_compaction_recovers_from_interruption_and_is_idempotent(
    spark, store, monkeypatch, moves_before_the_stop
):
    table = tables.MINUTE_BARS
    times = [
        f"2024-0{month}-02 10:00:0{second}" for month in (1, 2) for second in range(3)
    ]
    trades = make_flagged_trades(
        spark, [trade(time, 10.0 + i, id=i % 3) for i, time in enumerate(times)]
    )
    with store.transaction() as txn:
        txn.append(table, bars.build_minute_bars(trades, "id"), fragment_by="id")
    expected = bars.publish(bars.build_minute_bars(trades)).toArrow()

    remaining_moves = [Folder.move] * moves_before_the_stop

    def move_or_interrupt(*args):
        if not remaining_moves:
            raise InterruptedError
        remaining_moves.pop()(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_or_interrupt)
        compact(store, [table], partitions_per_commit=1)
    reopened_store = Store(spark, store.root)
    assert_same_rows(bars.publish(reopened_store.read(table)), expected)

    compact(reopened_store, [table])
    last_commit = reopened_store.commits.latest()
    compact(reopened_store, [table])
    assert reopened_store.commits.latest() == last_commit
    assert_same_rows(bars.publish(read_table_directly(store, table)), expected)


@pytest.fixture
def sorted_for_writing(spark, monkeypatch):
    """Record the physical plan and task count of each sortWithinPartitions input, in call order."""
    sort_inputs, df_class = [], type(spark.range(0))
    original_sort = df_class.sortWithinPartitions

    def record_and_sort(df, *keys):
        sort_inputs.append(
            SimpleNamespace(plan=get_physical_plan(df), tasks=df.rdd.getNumPartitions())
        )
        return original_sort(df, *keys)

    monkeypatch.setattr(df_class, "sortWithinPartitions", record_and_sort)
    return sort_inputs


@pytest.mark.parametrize("extra_rows_in_one", [0, 200_000])
def test_compaction_shuffles_only_oversized_partitions(
    spark, store, sorted_for_writing, extra_rows_in_one
):
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    base_row_count = num_partitions * 12_000
    table = Table("parts", "id bigint, part int", ("id",), "part")
    input_df = spark.range(base_row_count + extra_rows_in_one).selectExpr(
        "id div 100 AS id",
        f"int(if(id < {base_row_count}, id % {num_partitions}, 0)) AS part",
        "id % 7 AS delivery",
    )
    with store.transaction() as txn:
        txn.append(table, input_df, fragment_by="delivery")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        compact(store, [table])

    sort_input = sorted_for_writing[-1]
    assert len(re.findall(r"\(\d+\) Exchange", sort_input.plan)) == bool(
        extra_rows_in_one
    )
    assert sort_input.tasks >= num_partitions
    assert (len(store.files(table, [0])) > 1) == bool(extra_rows_in_one)
    assert len(store.files(table, range(1, num_partitions))) == num_partitions - 1
    assert set(store.fragments(table).values()) == {1}
    assert all(
        file["id"].equals(file["id"].sort()) for file in read_data_files(store, table)
    )
    assert_same_rows(
        *(df.groupBy("id", "part").count() for df in (store.read(table), input_df))
    )


def test_compaction_merges_and_sorts_bars_in_one_shuffle(
    spark, store, sorted_for_writing
):
    trades = make_flagged_trades(
        spark, [trade(f"2024-01-02 10:00:0{i}", 10.0 + i, id=i) for i in range(3)]
    )
    with store.transaction() as txn:
        txn.append(
            tables.MINUTE_BARS, bars.build_minute_bars(trades, "id"), fragment_by="id"
        )
    compact(store, [tables.MINUTE_BARS])

    assert len(re.findall(r"\(\d+\) Exchange", sorted_for_writing[-1].plan)) == 1
    compacted_df = read_table_directly(store, tables.MINUTE_BARS)
    assert_same_rows(
        bars.publish(compacted_df), bars.publish(bars.build_minute_bars(trades))
    )


def test_compaction_with_precomputed_row_counts_scans_partitions_once(
    spark, store, monkeypatch
):
    monkeypatch.setattr("barsmith.storage.store._MIN_UNSHUFFLED_ROWS", 1)
    table = tables.TRADES
    start_date = dt.date(2024, 1, 2)
    days = [
        start_date + dt.timedelta(offset)
        for offset in range(spark.sparkContext.defaultParallelism)
    ]
    trades = make_flagged_trades(
        spark, [trade(f"{day} 10:00:00", id=i) for day in days for i in (1, 2)]
    )
    with store.transaction() as txn:
        txn.append(table, trades, fragment_by="id")
    counts = collect_row_counts(totals_by_partition(store, [table]), [table])

    assert count_rows_read(
        spark, lambda: compact(store, [table], row_counts=counts)
    ) == 2 * len(days)
    assert store.fragments(table) == {str(day): 1 for day in days}
    assert_same_rows(read_table_directly(store, table), table.conform(trades))


@pytest.mark.parametrize("counts", [{"0": 20}, {"0": 0, "1": 50_000, "7": 3}])
def test_compaction_preserves_rows_with_missing_or_stale_row_counts(
    spark, store, counts
):
    duplicated_df = spark.range(40).selectExpr("id div 2 AS id", "id % 2 AS delivery")
    with store.transaction() as txn:
        txn.append(NUMBERS_TABLE, duplicated_df, fragment_by="delivery")
    compact(store, [NUMBERS_TABLE], row_counts={NUMBERS_TABLE.name: counts})
    assert ids(read_table_directly(store, NUMBERS_TABLE)) == ids(duplicated_df)
    assert store.fragments(NUMBERS_TABLE) == {"0": 1, "1": 1}


def test_compaction_report_counts_once_and_preserves_duplicates_and_null_dates(
    spark, tmp_path, monkeypatch
):
    dates = [dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    dated_trades = [trade("2024-01-02 10:00:00", file_date=date) for date in dates]
    undated_trades = [{**row, "time_ns": None, "ticker": None} for row in dated_trades]
    tickers = [{"ticker": "A", "snapshot_date": date} for date in (*dates, None)]
    for name, rows in (
        ("trades", dated_trades * 2 + undated_trades),
        ("tickers", tickers),
    ):
        pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
    monkeypatch.setattr(
        GroupedData, "count", lambda _: pytest.fail("partitions were recounted")
    )

    assert set(map(tuple, compact_tables(spark, str(tmp_path)).collect())) == {
        ("trades", 20240102, 4, 4, 400),
        ("agg1m", 202401, 2, 1, 400),
        ("agg1d", 2024, 2, 1, 400),
        ("tickers", 2024, 2, 2, None),
        # Null join keys never match, so null partitions get separate before and after rows.
        *[("trades", None, 2, 0, None), ("trades", None, 0, 2, 200)],
        *[("agg1m", None, 2, 0, None), ("agg1m", None, 0, 1, 200)],
        *[("agg1d", None, 2, 0, None), ("agg1d", None, 0, 1, 200)],
        *[("tickers", None, 1, 0, None), ("tickers", None, 0, 1, None)],
    }


def test_compaction_skips_single_fragment_partitions(spark, store):
    for row_count in (20, 10):
        with store.transaction() as txn:
            txn.append(NUMBERS_TABLE, spark.range(row_count))
    original_files = store.files(NUMBERS_TABLE, [1])
    compact(store, [NUMBERS_TABLE])
    assert (
        store.fragments(NUMBERS_TABLE) == {"0": 1, "1": 1}
        and store.files(NUMBERS_TABLE, [1]) == original_files
    )


def test_upsert_rewrites_only_files_with_matching_keys(spark, store):
    store.save(NUMBERS_TABLE, spark.range(4))
    original_files = store.files(NUMBERS_TABLE)
    for updates_df in (spark.range(4, 7), spark.range(6, 9), spark.range(0)):
        with store.transaction() as txn:
            txn.upsert(NUMBERS_TABLE, updates_df)
    assert ids(read_table_directly(store, NUMBERS_TABLE)) == list(range(9))
    assert (
        set(original_files) < set(store.files(NUMBERS_TABLE))
        and store.commits.latest().version == 3
    )


def test_read_preserves_session_config(spark, store):
    original_conf = spark.conf.getAll
    store.save(NUMBERS_TABLE, spark.range(3))
    assert spark.conf.getAll == original_conf


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
