"""Daily trade files: pipe-delimited text with a header, named like `2023-01-03.csv.zst`."""

from __future__ import annotations

import datetime as dt
import re
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import substring, substring_index

from barsmith.functions import parsing
from barsmith.functions.labels import TAPES, VENUES, Enumeration
from barsmith.sources.delimited import Field, FileFormat
from barsmith.sources.lines import TextFiles

_TIME_FIELDS = ("time", "time_participant", "time_trf")


def build_trade_format(venues: Enumeration = VENUES) -> FileFormat:
    """Build the trade file format. Venue fields accept a feed code or a label from `venues`."""
    parse_id = partial(parsing.unsigned, bits=64, data_type="decimal(20,0)")
    parse_venue = partial(parsing.enumerated, codes=VENUES.labels, labels=venues)
    fields = (
        Field("sequence_number", parse_id, default="0"),
        Field(
            "tape",
            partial(parsing.enumerated, codes=TAPES.labels, labels=TAPES),
            required=True,
        ),
        Field("id", parse_id, default="0"),
        Field("ticker", default=""),
        Field("time", parsing.epoch_nanoseconds, required=True),
        Field("time_participant", parsing.epoch_nanoseconds),
        Field("time_trf", parsing.epoch_nanoseconds),
        Field("price", parsing.finite_number, default="0"),
        Field(
            "size", partial(parsing.unsigned, bits=32, data_type="bigint"), default="0"
        ),
        Field("conditions", parsing.byte_list, default="[]"),
        Field(
            "correction",
            partial(parsing.unsigned, bits=8, data_type="smallint"),
            default="0",
        ),
        Field("exchange", parse_venue, required=True),
        Field("trf", parse_venue),
    )
    return FileFormat(fields, file_date=_file_date_column, split=parsing.pipe_fields)


def parse_trades(
    files: TextFiles, venues: Enumeration = VENUES, every_line: bool = False
) -> DataFrame:
    """Parse and validate trade lines; see `FileFormat.parse`. Time columns get the suffix `_ns`."""
    parsed = build_trade_format(venues).parse(files, every_line)
    return parsed.withColumnsRenamed({name: f"{name}_ns" for name in _TIME_FIELDS})


def file_date(file_name: str) -> dt.date | None:
    """Parse the date prefix of a file's base name. Return None if it is missing or invalid."""
    date_match = re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", file_name.rpartition("/")[2])
    try:
        return dt.date.fromisoformat(date_match[0]) if date_match else None
    except ValueError:
        return None


def _file_date_column(file_name: Column) -> Column:
    return parsing.parse_iso_date(substring(substring_index(file_name, "/", -1), 1, 10))
