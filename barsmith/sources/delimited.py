"""Delimited text parsing: fields are resolved by header name, validated and cast."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_position,
    coalesce,
    col,
    count_if,
    get,
    lit,
    size,
    transform,
    when,
)

from barsmith.operators.filters import filter_without_pushdown
from barsmith.operators.small import broadcast_if_small
from barsmith.sources.lines import TextFiles

Conversion = Callable[[Column], Column]


def unchanged(text: Column) -> Column:
    return text


@dataclass(frozen=True)
class Field:
    """A column in a file schema. `parse` returns null for invalid input.

    An empty or missing field falls back to the string `default`, or to null if there is no default.
    A null value is invalid if the field is `required`.
    """

    name: str
    parse: Conversion = unchanged
    default: str | None = None
    required: bool = False


@dataclass(frozen=True)
class FileFormat:
    """A delimited format: its schema, how to split lines and how to parse dates from file names."""

    fields: Sequence[Field]
    file_date: Conversion
    split: Conversion
    unquote: Conversion = unchanged
    needs_date: bool = False

    def parse(self, files: TextFiles, every_line: bool = False) -> DataFrame:
        """Return one row per non-empty data line, with its `file_date` and one column per field.

        `reason` is null for a valid line. Otherwise it is `file_name`, `field_count` or the name
        of the first invalid field, and `line` holds the raw text. Set `every_line` to also include
        headers and empty lines.
        """
        raw_cols = {f"{field.name}_text": self._text(field) for field in self.fields}
        parsed_cols = {
            field.name: field.parse(col(f"{field.name}_text")) for field in self.fields
        }
        field_errors = [when(_is_invalid(field), field.name) for field in self.fields]
        codegen_barrier = {"reason": _without_whole_stage_codegen(col("reason"))}
        return (
            self._bind(files, every_line)
            .withColumns(raw_cols | codegen_barrier)
            .withColumns(parsed_cols | codegen_barrier)
            .withColumn("reason", coalesce("reason", *field_errors))
            .withColumn("line", when(col("reason").isNotNull(), col("line")))
            .select(*files.lines.columns, "file_date", "reason", *parsed_cols)
        )

    def _bind(self, files: TextFiles, every_line: bool) -> DataFrame:
        """Split each data line and attach each declared field's position in its file's header."""
        header_names = transform(
            self.split(col("line")), lambda name: self.unquote(name)
        )
        positions = [
            (array_position("names", field.name) - 1)
            .cast("int")
            .alias(f"{field.name}_at")
            for field in self.fields
        ]
        headers = files.headers.withColumn("names", header_names).select(
            "file_name",
            self.file_date(col("file_name")).alias("file_date"),
            col("line_no").alias("header_no"),
            size("names").alias("width"),
            *positions,
        )
        missing_required_date = col("file_date").isNull() & lit(self.needs_date)
        field_count_mismatch = size("fields") != col("width")
        return (
            files.lines.join(headers, "file_name")
            .filter("true" if every_line else "line_no > header_no AND line <> ''")
            .withColumn("fields", self.split(col("line")))
            .withColumn(
                "reason",
                when(missing_required_date, "file_name").when(
                    field_count_mismatch, "field_count"
                ),
            )
        )

    def _text(self, field: Field) -> Column:
        text = self.unquote(get("fields", col(f"{field.name}_at")))
        return when(text != "", text).otherwise(field.default)


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid rows from the output of `FileFormat.parse`."""
    return filter_without_pushdown(parsed, col("reason").isNull()).drop(
        "line_no", "line", "reason"
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the file, line number, reason and text of each line `FileFormat.parse` rejected."""
    invalid = filter_without_pushdown(parsed, col("reason").isNotNull())
    return invalid.select("file_name", "line_no", "reason", "line")


def detect_header_drift(
    lines: DataFrame, expected_cols: Sequence[str], separator: str
) -> DataFrame:
    """Report missing, unknown and reordered columns in each file's header."""
    file_stats = lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no"),
        count_if(col("line") != "").alias("filled_lines"),
    )
    headers = lines.join(broadcast_if_small(file_stats), ["file_name", "line_no"])
    expected = lit(list(expected_cols))
    actual = F.split("line", f"[{separator}]")
    return headers.select(
        "file_name",
        array_except(expected, actual).alias("missing_columns"),
        F.filter(actual, lambda name: ~array_contains(expected, name)).alias(
            "unknown_columns"
        ),
        (array_intersect(actual, expected) != array_intersect(expected, actual)).alias(
            "reordered"
        ),
        (col("filled_lines") - (col("line") != "").cast("int")).alias("data_lines"),
    )


def _without_whole_stage_codegen(column: Column) -> Column:
    """Wrap `column` in an identity lambda to exclude its projection from whole-stage codegen.

    When fused into one Java method, a dozen parsers exceed the JVM's JIT size limit and run at
    half the speed of the small methods that Spark generates for a standalone projection.
    """
    return get(transform(array(column), lambda x: x), 0)


def _is_invalid(field: Field) -> Column:
    is_null = col(field.name).isNull()
    return (
        is_null if field.required else is_null & col(f"{field.name}_text").isNotNull()
    )
