"""Builders for small test inputs. All symbols, companies and trades are synthetic."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path
from zoneinfo import ZoneInfo

import duckdb
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barsmith.operators.flags import flag_trades
from barsmith.sources.datasets import SCHEMAS

NANOS_PER_SECOND = 10**9
NEW_YORK = ZoneInfo("America/New_York")
TRADE_HEADER = (
    "sequence_number|tape|id|ticker|time|time_participant|time_trf|"
    "price|size|conditions|correction|exchange|trf"
)


def to_epoch_nanos(local_time: str, fold: int = 0) -> int:
    """Convert a New York timestamp with up to nine fractional digits to epoch nanoseconds."""
    datetime_str, _, fraction = local_time.partition(".")
    local_dt = dt.datetime.fromisoformat(datetime_str).replace(
        tzinfo=NEW_YORK, fold=fold
    )
    return int(local_dt.timestamp()) * NANOS_PER_SECOND + int(fraction.ljust(9, "0"))


def trade(
    time: str | int, price: float = 10.0, size: int = 100, **fields: object
) -> dict:
    """Return a regular trade whose file date is its trade date. `fields` override the defaults."""
    time_ns = to_epoch_nanos(time) if isinstance(time, str) else time
    day = dt.datetime.fromtimestamp(time_ns // NANOS_PER_SECOND, NEW_YORK).date()
    defaults = {"sequence_number": 1, "tape": 1, "id": 1, "ticker": "A", "exchange": 10}
    return {
        **defaults,
        "time_ns": time_ns,
        "price": price,
        "size": size,
        "file_date": day,
        **fields,
    }


def make_trade_line(**fields: object) -> str:
    """Return a line matching `TRADE_HEADER`, with `fields` overriding the valid defaults."""
    defaults = "1|1|7|A|2023-01-03 09:30:00|||10.5|100|[]|0|10|".split("|")
    return "|".join(
        map(str, (dict(zip(TRADE_HEADER.split("|"), defaults)) | fields).values())
    )


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with an input table's declared schema; missing fields are null."""
    return pa.Table.from_pylist(list(rows), _arrow_schema(table_name))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_flagged_trades(spark: SparkSession, trades: Iterable[dict]) -> DataFrame:
    trades_df = make_df(spark, "trades", trades).withColumn(
        "file_name", lit(None).cast("string")
    )
    return flag_trades(trades_df)


def make_line_rows(files: dict[str, Sequence[str]], step: int = 1) -> list[dict]:
    """Return one row per line, numbered `step`, 2 * `step` and so on within each file."""
    return [
        {"file_name": file_name, "line_no": index * step, "line": line}
        for file_name, lines in files.items()
        for index, line in enumerate(lines, start=1)
    ]


def write_file(path: Path, lines: Sequence[str], ending: str = "\n") -> None:
    """Write lines to `path`, using Zstandard compression if its suffix is `.zst`."""
    content = "".join(line + ending for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(zstandard.compress(content) if path.suffix == ".zst" else content)


@cache
def _arrow_schema(table_name: str) -> pa.Schema:
    columns = SCHEMAS[table_name].replace("array<smallint>", "smallint[]")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE empty ({columns.replace('timestamp', 'timestamptz')})"
        )
        return connection.table("empty").to_arrow_table().schema
