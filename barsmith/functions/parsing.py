"""Strict string parsers. Each returns null unless the input exactly matches its format.

Spark's built-in casts are too lenient for validation: they trim spaces and accept `NaN` or `1d`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    concat,
    concat_ws,
    length,
    lit,
    lpad,
    octet_length,
    regexp_extract_all,
    replace,
    rpad,
    split,
    substring,
    unix_seconds,
    when,
)

from barsmith.functions import clock
from barsmith.functions.labels import Enumeration

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_BYTE_PATTERN = r"0*(?:25[0-5]|2[0-4]\d|1\d\d|\d\d?)(?!\d)"
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_MONTH_NAMES = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()

# Supported years, each fully representable in signed 64-bit epoch nanoseconds.
_FIRST_YEAR, _LAST_YEAR = 1970, 2261


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def unsigned(text: Column, bits: int, data_type: str) -> Column:
    """Parse a digits-only string as an unsigned integer that fits in `bits` bits."""
    value = when(is_full_match(text, r"\d+"), text.try_cast(data_type))
    return when(value <= lit(str(2**bits - 1)).cast(data_type), value)


def finite_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    well_formed = is_full_match(text, r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?")
    value = when(well_formed, text.try_cast("double"))
    return when(F.abs(value) < float("inf"), value)


def byte_list(text: Column) -> Column:
    """Parse a list of integers from 0 to 255, such as `[14,41]`."""
    items = split(btrim(text, lit("[]")), ",").cast("array<smallint>")
    well_formed = is_full_match(text, rf"\[{_BYTE_PATTERN}(?:,{_BYTE_PATTERN})*+\]")
    return when(text == "[]", array()).when(well_formed, items)


def enumerated(text: Column, codes: Iterable[int], labels: Enumeration) -> Column:
    """Parse one of `codes`, or one of the enumeration's labels, into a code."""
    is_code = is_full_match(text, "|".join(str(code) for code in codes))
    return when(is_code, text.cast("bigint")).otherwise(labels.code(text))


def epoch_nanoseconds(text: Column) -> Column:
    """Parse epoch nanoseconds, or New York time like `2023-01-03 09:30:00.000000001`."""
    day = substring(text, 1, 10).try_cast("date")
    hour, minute, second = (
        substring(text, start, 2).cast("int") for start in (12, 15, 18)
    )
    fraction_ns = rpad(substring(text, 21, 9), 9, "0").cast("bigint")
    timestamp = clock.local_time(day, hour * 3600 + minute * 60 + second)
    is_local_time = is_full_match(
        text, rf"{_ISO_DATE_PATTERN} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{1,9}})?"
    )
    year_in_range = substring(text, 1, 4).between(str(_FIRST_YEAR), str(_LAST_YEAR))
    return when(is_full_match(text, r"\d++"), text.try_cast("bigint")).when(
        is_local_time & year_in_range,
        unix_seconds(timestamp) * clock.SECOND_NS + fraction_ns,
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return when(is_full_match(text, _ISO_DATE_PATTERN), text.try_cast("date"))


def lenient_date(text: Column) -> Column:
    """Parse `2019-03-07`, `2019/03/07`, `20190307` or `07 Mar 2019`.

    The first format may include a time component, which is ignored.
    """

    def to_iso(year_pos: int, month: Column, day_pos: int) -> Column:
        return concat_ws(
            "-", substring(text, year_pos, 4), month, substring(text, day_pos, 2)
        )

    month_names = split(lit(" ".join(_MONTH_NAMES)), " ")
    month_number = array_position(month_names, substring(text, 4, 3)).cast("string")
    delimited_pattern = r"\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\dZ?)?|\d{4}/\d\d/\d\d"
    return parse_iso_date(
        when(
            is_full_match(text, delimited_pattern), to_iso(1, substring(text, 6, 2), 9)
        )
        .when(is_full_match(text, r"\d{8}"), to_iso(1, substring(text, 5, 2), 7))
        .when(
            is_full_match(text, r"\d\d \w{3} \d{4}"),
            to_iso(8, lpad(month_number, 2, "0"), 1),
        )
    )


def pipe_fields(line: Column) -> Column:
    """Split a pipe-delimited line into fields. Quoting is not supported."""
    return split(line, r"\|")


def csv_fields(record: Column) -> Column:
    """Split a CSV record on commas outside double quotes, preserving the quotes.

    Returns an empty array for a record with an unclosed quote.
    """
    field_pattern = r'((?:"[^"]*+"|[^",]++)*+),'
    fields = regexp_extract_all(concat(record, lit(",")), lit(field_pattern), 1)
    return when(has_unbalanced_quotes(record), array()).otherwise(fields)


def unquote(field: Column) -> Column:
    """Strip the enclosing double quotes from a CSV field and unescape embedded quotes."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)


def has_unbalanced_quotes(text: Column) -> Column:
    """Check whether the string contains an odd number of double quotes."""
    quote_count = octet_length(text) - octet_length(replace(text, lit('"'), lit("")))
    return quote_count.bitwiseAND(1) == 1


def opens_quoted_field(line: Column) -> Column:
    """Check whether the first line of a CSV record ends inside a quoted field."""
    return is_full_match(
        line,
        rf'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|[^",][^,]*+)?,)*+"{_QUOTED_CONTENT_PATTERN}',
    )


def closes_quoted_field(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field closes that field correctly."""
    return line.rlike(rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,|\r?\z)')
