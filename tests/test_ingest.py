"""Tests for file ingestion. All input records, including the malformed ones, are synthetic."""

from __future__ import annotations

import datetime as dt
import gzip
import json
from collections import Counter

import pytest
import zstandard

from barsmith import cli
from barsmith.plans.bar_tables import append_trades
from barsmith.plans.ingest import TradeLoader, load_ticker_files
from barsmith.sources import lines
from barsmith.sources.datasets import read_table, read_venue_labels
from barsmith.sources.trade_files import parse_trades
from barsmith.storage import tables
from barsmith.storage.files import Folder
from barsmith.storage.store import Store
from tests import awkward
from tests.builders import (
    TRADE_HEADER,
    make_df,
    make_line_rows,
    to_epoch_nanos,
    make_trade_line,
    write_file,
)
from tests.support import session_settings


def read_sorted_rows(store, table, *columns):
    return sorted(tuple(row) for row in store.read(table).select(*columns).collect())


def test_parse_trades_reports_invalid_fields_and_casts_valid_fields(spark, awkward_dir):
    invalid = awkward.INVALID_TRADE_FIELDS
    valid = awkward.VALID_TRADE_FIELDS
    cases = [
        (name, text)
        for fields in (invalid, valid)
        for name, texts in fields.items()
        for text in texts
    ]
    lines_by_file = {
        "f": [TRADE_HEADER, *(make_trade_line(**{name: text}) for name, text in cases)]
    }
    files = lines.TextFiles.from_lines(
        make_df(spark, "trade_lines", make_line_rows(lines_by_file))
    )
    parsed = parse_trades(files, read_venue_labels(spark, awkward_dir)).collect()
    actual = {cases[row.line_no - 2]: row for row in parsed}

    expected = {
        (name, text): name if text in invalid.get(name, ()) else None
        for name, text in cases
    }
    assert {case: row.reason for case, row in actual.items()} == expected
    assert (
        actual["sequence_number", "18446744073709551615"].sequence_number == 2**64 - 1
    )
    assert actual["time", "2022-11-06 01:30:00.5"].time_ns == to_epoch_nanos(
        "2022-11-06 01:30:00.5", fold=0
    )
    assert actual["time", "2023-03-12 02:30:00"].time_ns == to_epoch_nanos(
        "2023-03-12 03:30:00"
    )
    assert actual["conditions", "[41,14,41]"].conditions == [41, 14, 41]
    assert (actual["conditions", ""].conditions, actual["price", ""].price) == ([], 0)
    assert (actual["tape", "B-ARCA"].tape, actual["trf", "Venue 4"].trf) == (2, 4)


def test_preserves_records_and_line_numbers_across_splits_and_unbalanced_quotes(
    spark, store, tmp_path
):
    unbalanced_lines = ['5" disk,quote', 'x,"never closed']
    records = [
        "a,b",
        *unbalanced_lines,
        '1,"x\n\n""y""\r\nz"',
        "",
        '"\n","\n"',
        'ends with 5"',
    ]
    records += [f"{n},plain" for n in range(40)] + unbalanced_lines
    write_file(tmp_path / "in é/a+b %41/f.csv", records, ending="\r\n")
    folder = Folder(spark, f"{tmp_path}/in é")
    with store.transaction() as txn:
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
            lines_df = txn.stage(lines.scan_files(spark, folder, folder.files()).lines)
        assert lines_df.select("split").distinct().count() > 4
        records_df = lines.strip_carriage_returns(
            lines.join_quoted_lines(lines.add_line_numbers(lines_df))
        )
        result = sorted(records_df.collect(), key=lambda row: row.line_no)

    assert [row.line for row in result] == records
    assert [row.line_no for row in result] == [1, 2, 3, 4, 8, 9, *range(12, 55)]
    assert {row.file_name for row in result} == {"a+b %41/f.csv"}


def test_detects_compression_from_content_not_extension(store, tmp_path):
    for trade_id, (name, compress) in enumerate(
        [("a.csv", zstandard.compress), ("b.zst", bytes), ("c", gzip.compress)]
    ):
        text = f"{TRADE_HEADER}\n{make_trade_line(id=trade_id)}\n\nbad"
        (tmp_path / f"2023-01-03.{name}").write_bytes(compress(text.encode()))
    (tmp_path / "2023-01-04.csv").touch()
    TradeLoader(store, str(tmp_path)).backfill()
    assert read_sorted_rows(store, tables.TRADES, "id") == [(0,), (1,), (2,)]
    assert (
        read_sorted_rows(store, tables.TRADE_QUARANTINE, "line_no", "line")
        == [(4, "bad")] * 3
    )


def test_backfill_loads_newest_first_and_resumes_after_crash(
    spark, store, tmp_path, monkeypatch
):
    late_trade = make_trade_line(id=2, time="2023-01-03 15:00:00")
    write_file(
        tmp_path / "2023-01-03.csv.zst",
        [TRADE_HEADER, make_trade_line(id=1), "", "cut|short"],
    )
    write_file(
        tmp_path / "2023-01-04.csv",
        [TRADE_HEADER, late_trade, late_trade],
        ending="\r\n",
    )
    write_file(tmp_path / "2023-01-05.csv.zst", [TRADE_HEADER, make_trade_line(id=3)])
    write_file(tmp_path / "notes.txt", ["not a trade file"])
    cutoff = dt.date(2023, 1, 4)

    def crash_in_second_commit(txn, trades):
        append_trades(txn, trades)
        if store.has(tables.TRADES):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("barsmith.plans.ingest.append_trades", crash_in_second_commit)
        TradeLoader(store, str(tmp_path), cutoff, dates_per_commit=1).backfill()
    assert read_sorted_rows(store, tables.TRADES, "id") == [(2,), (2,)]

    loader = TradeLoader(Store(spark, store.root), str(tmp_path), cutoff)
    loader.backfill()
    version = store.commits.latest().version
    loader.backfill()
    assert store.commits.latest().version == version
    assert read_sorted_rows(store, tables.TRADE_QUARANTINE, "line_no", "reason") == [
        (4, "field_count")
    ]
    assert sorted(
        tuple(row) for row in loader.report().drop("file_date").collect()
    ) == [
        ("2023-01-03.csv.zst", "loaded", 2, 1, 1),
        ("2023-01-04.csv", "loaded", 1, 2, 0),
        ("2023-01-05.csv.zst", "future", None, 0, 0),
        ("notes.txt", "undated", None, 0, 0),
    ]


def test_strict_load_fails_fast_and_resumes_after_file_is_fixed(store, tmp_path):
    for day in (3, 4, 5):
        write_file(
            tmp_path / f"2023-01-0{day}.csv", [TRADE_HEADER, make_trade_line(id=day)]
        )
    write_file(
        tmp_path / "2023-01-04.csv",
        [TRADE_HEADER, make_trade_line(), make_trade_line(size="-1")],
    )
    command = [store.root, "load-trades", str(tmp_path), "--strict"]

    with pytest.raises(SystemExit, match="2023-01-04.csv, line 3: invalid size"):
        cli.main(command)
    assert read_sorted_rows(store, tables.TRADES, "id") == [(5,)]

    write_file(tmp_path / "2023-01-04.csv", [TRADE_HEADER, make_trade_line(id=4)])
    cli.main(command)
    assert read_sorted_rows(store, tables.TRADES, "id") == [(3,), (4,), (5,)]
    assert read_sorted_rows(store, tables.EXTENDED_DAILY_BARS, "volume", "count") == [
        (300, 3)
    ]


def test_ticker_load_is_idempotent_and_preserves_text(store, tmp_path):
    for name, records in awkward.make_ticker_files().items():
        write_file(tmp_path / name, records)
    load_ticker_files(store, str(tmp_path))
    load_ticker_files(store, str(tmp_path))

    loaded = store.read(tables.TICKERS).collect()
    by_ticker = {row.ticker: row for row in loaded}
    assert len(loaded) == 13
    assert by_ticker["NULL"].description == 'one, "two"\n\nthree\r\n"four'
    assert (by_ticker["NULL"].cik, by_ticker["NULL"].name) == ("007", "'t Zand")
    assert (by_ticker[" a "].description, by_ticker[" a "].type) == (
        "back\\slash\\",
        "",
    )
    assert {by_ticker[f"D{i}"].list_date for i in range(5)} == {dt.date(2019, 3, 7)}
    assert by_ticker["LONG"].snapshot_date == dt.date(2022, 12, 30)
    assert Counter(
        row.reason for row in store.read(tables.TICKER_QUARANTINE).collect()
    ) == {
        "file_name": 2,
        "field_count": 1,
        "sic_code": 2,
        "total_employees": 1,
        "list_date": 4,
        "share_class_shares_outstanding": 1,
        "weighted_shares_outstanding": 1,
    }
    assert sorted(store.fragments(tables.TICKERS)) == ["2022", "2023"]


def test_cli_loads_exchanges_and_runs_sql(store, tmp_path, capsys):
    write_file(
        tmp_path / "good.json", [json.dumps({"results": [{"id": 5, "name": "Fifth"}]})]
    )
    write_file(tmp_path / "later.json", ['{"status": "ERROR"}'])
    cli.main([store.root, "load-exchanges", str(tmp_path)])
    cli.main(
        [
            store.root,
            "sql",
            "SELECT upper(name) FROM exchanges WHERE updateVolume(array(1S))",
        ]
    )
    assert "FIFTH" in capsys.readouterr().out
