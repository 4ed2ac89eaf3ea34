"""Read text files as numbered lines with per-file headers.

Spark's CSV reader applies one header to all files, maps columns by position and does not number
lines, so it can neither handle header drift nor report the location of a malformed line.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    row_number,
    sequence,
    sort_array,
    struct,
    substr,
    url_decode,
    when,
)

from barsmith.functions.parsing import (
    closes_quoted_field,
    has_unbalanced_quotes,
    opens_quoted_field,
)
from barsmith.operators.slices import cumulative_window
from barsmith.operators.small import broadcast_if_small
from barsmith.sources import compression
from barsmith.storage.files import (
    Folder,
    resolve_arrow_path,
    batched_listing,
    escape_glob,
)
from barsmith.workspace import register_pickle_by_value

# A quote left open beyond this limit is treated as unmatched, and its lines are parsed separately.
MAX_RECORD_LINES = 100_000

# Limits the size of the broadcast headers. A file with a longer header raises an error.
_MAX_HEADER_BYTES = 1 << 16


@dataclass(frozen=True)
class TextFiles:
    """File lines and headers, both with `file_name`, `line_no` and `line` columns.

    `lines` includes the header lines.
    """

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> TextFiles:
        """Build from `lines`, using each file's lowest-numbered line as its header."""
        header_keys = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
        headers = lines.join(
            broadcast_if_small(header_keys), ["file_name", "line_no"], "semi"
        )
        return cls(lines, broadcast_if_small(headers))


def scan_files(spark: SparkSession, folder: Folder, names: Sequence[str]) -> TextFiles:
    """Scan files, decompressing each based on its magic bytes regardless of its extension.

    Headers are read separately so that lines can be parsed during the scan. Until
    `add_line_numbers` is applied, `line_no` is only consecutive within each `split` of a file.
    """
    headers, correctly_named, misnamed = [], [], []
    for name in names:
        with folder.open(name) as stream:
            codec = compression.detect_codec(stream)
            header = compression.open_decompressed(stream).readline(_MAX_HEADER_BYTES)
        if len(header) == _MAX_HEADER_BYTES:
            raise ValueError(f"{name} does not start with a header line")
        headers.append(
            header.decode("utf-8-sig", "replace").removesuffix("\n").removesuffix("\r")
        )
        (
            correctly_named
            if codec == compression.infer_codec_from_name(name)
            else misnamed
        ).append(name)

    readers = ((_scan_by_extension, correctly_named), (_scan_by_content, misnamed))
    lines = reduce(
        DataFrame.union,
        (read(spark, folder, files) for read, files in readers if files),
    )
    header_lines = spark.createDataFrame(
        pa.table({"file_name": names, "line": headers})
    )
    return TextFiles(
        lines.withColumn("line_no", monotonically_increasing_id()),
        broadcast(header_lines.withColumn("line_no", lit(1))),
    )


def add_line_numbers(materialized_lines: DataFrame) -> DataFrame:
    """Renumber `line_no` from 1 within each file.

    The input must be materialized and have a row for every line from `scan_files`. Adding one
    offset per split avoids sorting or shuffling the lines.
    """
    split_stats = materialized_lines.groupBy("file_name", "split").agg(
        F.max("line_no").alias("last"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(
        cumulative_window(Window.partitionBy("file_name").orderBy("split"))
    )
    offsets = split_stats.select(
        "file_name", "split", (last_line_no - col("last")).alias("offset")
    )
    with_offsets = materialized_lines.join(
        broadcast_if_small(offsets), ["file_name", "split"]
    )
    return with_offsets.withColumn("line_no", col("line_no") + col("offset")).drop(
        "split", "offset"
    )


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Reassemble multiline CSV records, keeping each record's first line number.

    Spans are detected from the few lines with an odd number of quotes, and only lines within a
    span are regrouped. A quote opens a span only if it starts a field and the next unbalanced line
    closes it, so an unmatched quote affects only its own line.
    """
    spans = _find_multiline_spans(lines).withColumn(
        "line_no", explode(sequence("first", "line_no"))
    )
    with_spans = lines.join(broadcast_if_small(spans), ["file_name", "line_no"], "left")
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))
    multiline_records = (
        with_spans.filter(col("first").isNotNull())
        .groupBy("file_name", "first")
        .agg(array_join(sorted_lines["line"], "\n").alias("line"))
        .withColumnRenamed("first", "line_no")
    )
    return (
        with_spans.filter(col("first").isNull())
        .drop("first")
        .unionByName(multiline_records)
    )


def strip_carriage_returns(lines: DataFrame) -> DataFrame:
    """Strip the trailing carriage return that CRLF line endings leave on each record."""
    line = col("line")
    stripped = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return lines.withColumn("line", stripped)


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the start (`first`) and end (`line_no`) line numbers of each multiline record."""
    line = col("line")
    file_window = Window.partitionBy("file_name").orderBy("line_no")
    unbalanced_lines = lines.filter(has_unbalanced_quotes(line)).select(
        "file_name",
        "line_no",
        opens_quoted_field(line).alias("opens"),
        closes_quoted_field(line).alias("closes"),
        row_number().over(file_window).alias("place"),
    )
    # A line that could both open and close a field toggles the quote state; any other line sets it.
    reset_position = when(~(col("opens") & col("closes")), expr("place - int(opens)"))
    last_reset_position = coalesce(
        last(reset_position, ignorenulls=True).over(cumulative_window(file_window)),
        lit(0),
    )
    opening_line_no = when(
        (col("place") - last_reset_position) % 2 == 1, col("line_no")
    )
    candidate_spans = unbalanced_lines.withColumn("opened", opening_line_no).withColumn(
        "first", lag("opened").over(file_window)
    )
    is_valid_span = col("closes") & (col("line_no") - col("first") < MAX_RECORD_LINES)
    return candidate_spans.filter(is_valid_span).select("file_name", "first", "line_no")


def _scan_by_extension(
    spark: SparkSession, folder: Folder, names: Sequence[str]
) -> DataFrame:
    paths = [escape_glob(f"{folder.path}/{name}") for name in names]
    with batched_listing(spark):
        lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        _relative_path(folder, col("_metadata.file_path")).alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )


def _scan_by_content(
    spark: SparkSession, folder: Folder, names: Sequence[str]
) -> DataFrame:
    """Stream files with PyArrow, one task per file, since Spark infers codecs by extension only."""
    register_pickle_by_value(compression.__name__)
    read_batches = partial(
        compression.read_lines, *resolve_arrow_path(folder.path), list(names)
    )
    lines = spark.range(len(names), numPartitions=len(names)).mapInArrow(
        read_batches, "file_name string, line binary"
    )
    return lines.selectExpr("file_name", "0L AS split", "string(line) AS line")


def _relative_path(folder: Folder, uri: Column) -> Column:
    """Convert a scanned file's URI to a path relative to `folder`."""
    path = substr(uri, lit(len(folder.uri) + 2))
    return (
        when(
            ~uri.startswith(folder.uri),
            raise_error(f"a file lies outside {folder.uri}"),
        )
        .when(uri.contains("%"), url_decode(replace(path, lit("+"), lit("%2B"))))
        .otherwise(path)
    )
