"""Tests for physical plan properties that affect performance on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from barsmith.analytics import microstructure, resampling
from barsmith.analytics import queries as analytics
from barsmith.functions import clock
from barsmith.operators import bars, slices
from barsmith.plans import export
from barsmith.quality import audits, prices
from barsmith.quality import queries as quality
from barsmith.sources import queries as sources
from barsmith.sources.datasets import read_table, read_trades
from barsmith.sources.delimited import rejected
from barsmith.sources.lines import TextFiles
from barsmith.sources.trade_files import parse_trades
from barsmith.storage import tables
from barsmith.storage.store import Table
from tests.support import get_physical_plan, session_settings


def test_bars_use_single_shuffle_with_partial_aggregation(spark, awkward_dir):
    plan = get_physical_plan(bars.build_minute_bars(read_trades(spark, awkward_dir)))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "partial_min" in plan
    assert "EqualTo(correction,0)" in re.search("PushedFilters: .*", plan)[0]
    assert "exchange" not in re.search("ReadSchema: .*", plan)[0]


def test_ticker_filter_is_pushed_down_to_fragmented_table_scans(
    spark, store, awkward_dir
):
    with store.transaction() as txn:
        bars_by_tape = bars.build_minute_bars(read_trades(spark, awkward_dir), "tape")
        txn.append(tables.MINUTE_BARS, bars_by_tape, fragment_by="tape")
    plan = get_physical_plan(export.read_formatted_bars(store, "A", tables.MINUTE_BARS))
    scans = re.findall("PushedFilters: .*", plan)
    assert scans and all("EqualTo(ticker,A)" in scan for scan in scans)


def test_parse_trades_splits_each_line_once(spark, awkward_dir):
    files = TextFiles.from_lines(read_table(spark, awkward_dir, "trade_lines"))
    plan = get_physical_plan(rejected(parse_trades(files)))
    assert plan.count("split(line#") == 1
    assert "hashpartitioning" not in plan


def test_top_movers_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        analytics.top_movers(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    ("query", "then_totals_by"),
    [
        (quality.bad_ticks, []),
        (quality.sequence_order_audit, []),
        (quality.trading_gaps, []),
        (analytics.volume_bars, []),
        (analytics.tick_rule_order_flow, []),
        (analytics.implied_spread, ["ticker, month_key"]),
    ],
)
def test_trades_without_skew_are_shuffled_once(
    spark, awkward_dir, query, then_totals_by
):
    plan = re.sub(r"#\d+L?", "", get_physical_plan(query(spark, awkward_dir)))
    assert re.findall(r"hashpartitioning\((.*), \d+\)", plan) == [
        "ticker, day",
        *then_totals_by,
    ]
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def rows_per_sorting_task(spark, job, trade_count):
    """Plan `job` over `trade_count` synthetic trades and return the average rows per sort task."""
    trades = spark.range(trade_count).selectExpr(
        "string(id % 499) AS ticker",
        "date'2024-01-02' + int(id % 2) AS day",
        "id AS time_ns",
        "id AS sequence_number",
        "10d + id % 7 AS price",
        "if(id % 100000 = 0, 20000L, 100L) AS size",
        "true AS update_intraday",
    )
    (num_partitions,) = re.findall(
        r"hashpartitioning\(ticker#\d+, day#\d+, (\d+)\)",
        get_physical_plan(job(trades)),
    )
    return trade_count / int(num_partitions)


def test_block_impact_scales_sort_partitions_with_input_size(spark):
    assert (
        rows_per_sorting_task(spark, microstructure.block_impact, 6_000_000) <= 500_000
    )


def test_volume_bars_scales_sort_partitions_with_input_size(spark):
    assert rows_per_sorting_task(spark, resampling.volume_bars, 6_000_000) <= 500_000


def test_sequence_order_scales_sort_partitions_with_input_size(spark):
    assert rows_per_sorting_task(spark, audits.sequence_order, 6_000_000) <= 500_000


@pytest.mark.parametrize(
    ("job", "result_rows"),
    [
        (resampling.volume_bars, 20_000),
        (microstructure.order_flow, 5_001),
        (prices.trading_gaps, 5_001),
        (audits.sequence_order, 5_001),
    ],
)
def test_slicing_skewed_day_keeps_output_partitions_bounded(
    spark, monkeypatch, job, result_rows
):
    monkeypatch.setattr(slices, "slice_limit", lambda spark, total_rows: 250)
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 500)
    # Synthetic trades within one minute: each fills a volume bar, and one ticker has half the rows.
    trades = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 'A', string(id div 4)) AS ticker",
        "unix_micros(timestamp'2024-01-02 15:00:00Z') * 1000 + id AS time_ns",
        "id AS sequence_number",
        "10d + id % 7 AS price",
        "5000L AS size",
        "true AS update_intraday",
    )
    trades = trades.withColumn("day", clock.day_of_ns(col("time_ns")))
    result = job(trades).withColumn("task", spark_partition_id()).toArrow().to_pandas()

    assert len(result) == result_rows
    assert result["task"].value_counts().max() <= 2 * slices.ROWS_PER_TASK


def test_bad_ticks_does_not_rescan_other_days_when_one_is_skewed(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(slices, "slice_limit", lambda spark, total_rows: 80)
    plan = get_physical_plan(quality.bad_ticks(spark, awkward_dir))
    assert "row_number" in plan
    assert len(re.findall("ReadSchema: .*conditions", plan)) == 1


def test_bad_ticks_filters_out_valid_trades_before_collecting_neighbours(
    spark, awkward_dir
):
    plan_tree = get_physical_plan(quality.bad_ticks(spark, awkward_dir)).partition(
        "\n\n"
    )[0]
    assert re.search(r"Filter \(\d+\)\W+Window", plan_tree)


@pytest.mark.parametrize("query", [sources.decode_trade_codes])
def test_label_lookup_does_not_shuffle_trades(spark, awkward_dir, query):
    assert "hashpartitioning" not in get_physical_plan(query(spark, awkward_dir))


def test_skewed_partition_is_written_by_multiple_tasks(spark, store):
    table = Table("skewed", "id bigint, part int", ("id",), "part", lambda: lit(1))
    df = spark.range(0, 80_000, numPartitions=8).select(xxhash64("id").alias("id"))
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        assert len(store.save(table, df).inputFiles()) > 2
