"""A small market dataset covering edge cases.

All data is synthetic, including the malformed lines and documents.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    NANOS_PER_SECOND,
    TRADE_HEADER,
    make_arrow_table,
    make_line_rows,
    to_epoch_nanos,
    trade,
    make_trade_line,
)

# The last two sort differently by code point than by UTF-16 code unit.
TICKERS = ["A", "a", "A.X", " A", "NULL", "", 'Q"/,\n', "É", "ｚ", "😀"]
DAYS = [dt.date(2023, 12, 28) + dt.timedelta(days) for days in range(54)]

INVALID_TRADE_FIELDS = {
    "sequence_number": ["-1", "+1", " 1", "1.0", "18446744073709551616", "١"],
    "tape": ["", "0", "4", "a-nyse"],
    "id": ["x", "1" * 45],
    "time": [
        "",
        "9223372036854775808",
        "-5",
        "2023-02-29 09:30:00",
        "2023-01-03 24:00:00",
        "2023-01-03 09:30:60",
        "2023-01-03T09:30:00",
        "2023-01-03 09:30:00.",
        "2023-01-03 09:30:00.0123456789",
        "1969-12-31 23:59:59",
        "2262-01-01 00:00:00",
    ],
    "time_participant": ["soon"],
    "time_trf": ["09:30"],
    "price": ["NaN", "Infinity", "1e999", "1d", "0x10", "1,5", ".", "1 "],
    "size": ["4294967296", "-100", "1e2"],
    "conditions": ["14", "[256]", "[14, 41]", "[14,]", "[-1]", "[[1]]", "["],
    "correction": ["256", "99999999999"],
    "exchange": ["", "0", "22", "venue 1"],
    "trf": ["201"],
}
VALID_TRADE_FIELDS = {
    "sequence_number": ["", "18446744073709551615", "0" * 30 + "7"],
    "tape": ["3", "B-ARCA"],
    "ticker": ["", "NULL", " a ", '"A', "É"],
    "time": [
        "1672756200000000001",
        "2022-11-06 01:30:00.5",
        "2023-03-12 02:30:00",
        "2023-01-03 23:59:59.999999999",
    ],
    "time_trf": ["0", "9223372036854775807", "2261-12-31 23:59:59"],
    "price": ["", "-.5", "+1.", "1E-4"],
    "size": ["", "4294967295", "007"],
    "conditions": ["", "[41,14,41]", "[0,255]", "[012]"],
    "correction": ["", "255"],
    "exchange": ["62", "Venue 1"],
    "trf": ["Venue 4"],
}


def write_tables(folder: Path) -> str:
    rng = random.Random(7)
    tables = {
        "trades": _make_daily_trades(rng)
        + _make_skewed_minute_trades(rng)
        + _make_time_boundary_trades(),
        "tickers": _make_snapshots(rng),
        "trade_lines": make_line_rows(make_trade_files(), step=3),
        "ticker_lines": make_line_rows(make_ticker_files(), step=3),
        "exchanges": _venues(),
        "exchange_responses": _make_responses(),
        "exchange_labels": [
            {"code": code, "label": f"Venue {code}"} for code in (1, 4, 10)
        ],
        "condition_labels": [
            {"code": code, "label": f"Cond, {code}"} for code in (2, 12, 37)
        ],
    }
    tables["trade_corrections"] = [
        row | {"correction": code, "price": 2.5, "size": index % 3}
        for index, row in enumerate(tables["trades"][::40])
        for code in (12, 10 + index % 3)
    ]
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_trade_files() -> dict[str, list[str]]:
    def make_case_lines(cases: dict[str, list[str]]) -> list[str]:
        return [
            make_trade_line(**{field: value})
            for field, values in cases.items()
            for value in values
        ]

    invalid_lines = make_case_lines(INVALID_TRADE_FIELDS)
    malformed_lines = [
        "",
        TRADE_HEADER,
        "1|1",
        make_trade_line() + "|",
        " ",
        make_trade_line(price="x", id="y"),
    ]
    return {
        "2023-03-13.csv.zst": [
            TRADE_HEADER,
            *make_case_lines(VALID_TRADE_FIELDS),
            "",
            make_trade_line(),
        ],
        "2023-03-10.b.csv.zst": [
            "exchange|feed|time|tape|tape",
            "4|main|1678458600000000000|2|x",
        ],
        "2023-03-10.a [1]+%20é.csv.zst": [
            TRADE_HEADER,
            make_trade_line(),
            "",
            *invalid_lines,
        ],
        "2023-03-09.csv": [
            TRADE_HEADER,
            make_trade_line(),
            make_trade_line(),
            *malformed_lines,
        ],
        "2023-03-08.csv.zst": [TRADE_HEADER],
        "2023-03-07.csv.zst": ["", TRADE_HEADER, "word"],
        "2023-03-06.csv.zst": [make_trade_line(), make_trade_line()],
        "2023-02-30.csv.zst": [TRADE_HEADER, make_trade_line()],
        "2099-01-01.csv.zst": [TRADE_HEADER.upper(), make_trade_line()],
        "_notes": [TRADE_HEADER, make_trade_line()],
    }


def make_ticker_files() -> dict[str, list[str]]:
    dates = [
        "2019-03-07",
        "2019/03/07",
        "20190307",
        "07 Mar 2019",
        "2019-03-07T23:00:00Z",
        "",
    ]
    dates += [
        "1500-01-01 01:02:03",
        "2019-02-29",
        "07 mar 2019",
        "7 Mar 2019",
        "2019-3-7",
    ]
    listings = [f"D{index},{text}" for index, text in enumerate(dates)]
    return {
        "a b/2022-12-30.csv": [
            "description,extra,ticker,cik,name,ticker",
            '"one, ""two""\n\nthree\r\n""four",x,NULL,007,\'t Zand,ignored',
            'back\\slash\\,, a ,,"",',
            "",
            f'"{'long ""quoted"", ' * 2000}\n",,LONG,,"\n",',
            "too,many,fields,in,this,one,here",
        ],
        "k=v/2022-12-30.csv": ["ticker,list_date", *listings],
        "2023-01-06.csv": [
            "sic_code,total_employees,share_class_shares_outstanding,weighted_shares_outstanding",
            *(
                "65535,4294967295,1.5e+09,-.5",
                ",,,",
                ",,,",
                "65536,,,",
                ",4294967296,,",
            ),
            *(",,NaN,", ",,,1e999", " 1,x,,"),
        ],
        "a b/latest.csv": ["ticker", "A", "A,B"],
        "2023-01-13.csv": ["ticker,name"],
    }


def _make_daily_trades(rng: random.Random) -> list[dict]:
    """Generate a few trades per ticker and day, with correlated prices, gaps and late arrivals."""
    rows, prices = [], dict.fromkeys(TICKERS, 50.0)
    for day in DAYS:
        factor_returns = [rng.gauss(0, 0.03) for _ in range(3)]
        for index, ticker in enumerate(TICKERS):
            prices[ticker] *= 1 + factor_returns[index % 3] + rng.gauss(0, 0.01)
            for _ in range(0 if index > 2 and rng.random() < 0.1 else 6):
                time_ns = (
                    to_epoch_nanos(f"{day} 08:00:00")
                    + rng.randrange(9 * 3600) * NANOS_PER_SECOND
                )
                rows.append(
                    _make_random_trade(rng, ticker, time_ns, round(prices[ticker], 2))
                )
        close = round(prices["A"], 2)
        rows += [
            trade(f"{day} 12:00:00", close, ticker=symbol)
            for symbol in ("TWIN1", "TWIN2")
        ]
        rows.append(trade(f"{day} 12:00:00", 5.0, ticker="FLAT"))
    return rows


def _make_skewed_minute_trades(rng: random.Random) -> list[dict]:
    """Generate adjacent minutes with skewed counts, ties, price outliers and many duplicates."""
    rows = []
    for ticker in ("A", "a"):
        for minute, count in enumerate(
            [70, 1, 0, 3, 21, 45, 10, 0, 0, 0, 0, 0, 12, 41]
        ):
            start_ns = to_epoch_nanos(f"2024-01-16 09:{28 + minute}:00")
            for _ in range(count):
                price = rng.choice(
                    [10.0, 10.0, 10.01, 10.02, 9.99] * 5 + [14.0, 1 / 3, 0.0001]
                )
                row = _make_random_trade(
                    rng,
                    ticker,
                    start_ns + rng.randrange(0, 60, 5) * NANOS_PER_SECOND,
                    price,
                )
                rows += [row] * rng.choice([1] * 20 + [2, 3, 8, 30])
    rows += [
        trade("2024-01-17 10:00:00", price, ticker="É") for price in (-3.0, 0.0, 1e7)
    ]
    # Exact halfway cases for rounding VWAP to four decimal places.
    for minute, price in enumerate((1.0001, 1.0002, 2.0005, -1.0003)):
        rows += [
            trade(f"2024-01-18 05:0{minute}:00", round(price + delta, 4))
            for delta in (0, 1e-4)
        ]
    return rows + [trade("2024-01-18 06:00:00", size=0)]


def _make_time_boundary_trades() -> list[dict]:
    """Generate trades at and around midnight, market open and close, and both DST transitions."""
    boundaries = [to_epoch_nanos("2023-11-05 01:30:00", fold) for fold in (0, 1)] + [
        to_epoch_nanos("2024-03-10 03:00:00")
    ]
    for day in ("2023-11-05", "2023-11-06", "2024-01-01", "2024-03-10"):
        boundaries += [
            to_epoch_nanos(f"{day} {time}")
            for time in ("00:00:00", "09:30:00", "16:00:00")
        ]
    offsets = (-1, 0, 30 * NANOS_PER_SECOND + 999, 60 * NANOS_PER_SECOND + 1000)
    return [
        trade(boundary + offset, 20.0 + 2 * index, 10_000, ticker="EDGE")
        for boundary in boundaries
        for index, offset in enumerate(offsets)
    ]


def _make_random_trade(
    rng: random.Random, ticker: str, time_ns: int, price: float
) -> dict:
    codes = rng.choices(
        [2, 10, 12, 13, 14, 15, 16, 32, 37, 38, 40, 0, 255], k=rng.randint(1, 3)
    )
    latency = rng.choice(
        [None, -5, 0, 1000, 1001, rng.randrange(11 * NANOS_PER_SECOND)]
    )
    row = trade(
        time_ns,
        price,
        rng.choice([0, 1, 100, 100, 700, 2500, 5000, 12_000, 2**32 - 1] + [300] * 6),
        ticker=ticker,
        sequence_number=rng.choice([0, 0, 1, 2, 99_999, 100_000, 350_000, 2**62]),
        tape=rng.randint(1, 3),
        conditions=rng.choice([None, [], [], codes]),
        correction=rng.choice([None, 0] * 10 + [1, 8]),
        exchange=rng.choice([1, 4, 10, 99]),
        trf=rng.choice([None, None, 4, 77]),
        time_participant_ns=None if latency is None else time_ns - latency,
        time_trf_ns=rng.choice([None, time_ns + 3, time_ns - 8]),
    )
    if rng.random() < 0.1 and row["file_date"].day in (1, 10, 16):
        row["file_date"] = rng.choice([DAYS[0], dt.date(2024, 1, 16), DAYS[-1]])
    return row


def _make_snapshots(rng: random.Random) -> list[dict]:
    rows = []
    for index, ticker in enumerate([*TICKERS[:-1], "SILENT"]):
        shares = 1000.0
        for day in DAYS[3::4]:
            shares *= rng.choice([1, 1, 1, 1.01, 2, 0.5, 1.4, 0.7])
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                rows.append(
                    {
                        "ticker": ticker,
                        "snapshot_date": day,
                        "name": rng.choice(["Acme"] * 8 + ["ACME", "Acme ", "", None]),
                        "cik": rng.choice([f"0{index // 2}"] * 8 + ["", None]),
                        "composite_figi": rng.choice(
                            [f"0{(index + 1) // 3}"] * 8 + [""]
                        ),
                        "sic_code": rng.choice([100 * (index % 3) + 11] * 8 + [None]),
                        "share_class_shares_outstanding": rng.choice(
                            [shares] * 8 + [0.0, None]
                        ),
                    }
                )
    return rows + [{"ticker": "BLANK", "snapshot_date": day} for day in DAYS[3:12:4]]


def _venues() -> list[dict]:
    return [
        {"id": 1, "name": None, "acronym": "A"},
        {"id": 1, "name": "", "acronym": "B"},
        {"id": 1, "name": ' Zürich, "West"\\ \r\n\n', "mic": None, "url": "a"},
        {
            "id": 1,
            "name": ' Zürich, "West"\\ \r\n\n',
            "mic": "X\r",
            "url": "#b",
            "type": "null",
        },
        {"id": 4, "name": "Another facility"},
        {"id": 4, "name": "Venue 4", "locale": ""},
        {"id": 4, "name": "Venue 4", "locale": ""},
        {"id": 30},
    ]


def _make_responses() -> list[dict]:
    bodies = [
        json.dumps({"results": _venues()}, indent=2),
        json.dumps(
            {
                "count": 2,
                "results": [{"name": "Renamed", "id": 10, "note": [1]}, {}, None],
            }
        ),
        '{"results": [{"id": 1, "name": "Cut"}, {"id": 2',
        '{"results": [{"id": 1, "name": "Unclosed"}]',
        '{"results": [{"id": 1, "name": "Trailing"}]} and more',
        '{"results": [{"id": 1, "name": "Overclosed"}]}}',
        "{'results': [{'id': 1}]}",
        '{"results": {"id": 1}}',
        '[{"results": [{"id": 1}]}]',
        '{"results": []}',
        '{"status": "ERROR"}',
        "",
        '{"results": [{"id": 1, "name": "Spliced"}]}, "status": "OK"',
    ]
    start = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)
    return [
        {
            "response_id": response_id,
            "fetched_at": start + dt.timedelta(response_id),
            "body": body,
        }
        for response_id, body in enumerate(bodies, start=1)
    ]
