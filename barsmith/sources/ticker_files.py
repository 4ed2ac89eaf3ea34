"""Ticker snapshot files: CSV with a header, named by their date like `2023-01-06.csv`.

Only double quotes quote. Apostrophes and backslashes are plain text.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

from barsmith.functions import parsing
from barsmith.sources.delimited import Field, FileFormat


def _parse_snapshot_date(file_name: Column) -> Column:
    return parsing.parse_iso_date(
        regexp_extract(file_name, r"(?:\A|/)([^/]*)\.csv\z", 1)
    )


TICKER_FORMAT = FileFormat(
    fields=(
        Field("ticker", default=""),
        Field("name", default=""),
        Field("primary_exchange", default=""),
        Field("type", default=""),
        Field("cik", default=""),
        Field("composite_figi", default=""),
        Field("share_class_figi", default=""),
        Field("phone_number", default=""),
        Field("description", default=""),
        Field("sic_code", partial(parsing.unsigned, bits=16, data_type="int")),
        Field("ticker_root", default=""),
        Field("homepage_url", default=""),
        Field(
            "total_employees", partial(parsing.unsigned, bits=32, data_type="bigint")
        ),
        Field("list_date", parsing.lenient_date),
        Field("share_class_shares_outstanding", parsing.finite_number),
        Field("weighted_shares_outstanding", parsing.finite_number),
    ),
    file_date=_parse_snapshot_date,
    split=parsing.csv_fields,
    unquote=parsing.unquote,
    needs_date=True,
)
