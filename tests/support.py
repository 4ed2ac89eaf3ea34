"""Test helpers for running SQL definitions and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barsmith.definitions import Definitions
from barsmith.storage.files import escape_glob
from barsmith.storage.store import Store, Table

DEFINITIONS = Definitions()


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_table_directly(store: Store, table: Table) -> DataFrame:
    """Read a table's directory as an external reader would, bypassing the commit log."""
    reader = (
        store.spark.read.format(table.format)
        .schema(table.columns)
        .options(**table.options)
    )
    return reader.load(escape_glob(store.path(table)))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run a job's SQL definition in DuckDB and return the result."""
    return run_sql(DEFINITIONS.sql(name), data_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of rows its tasks read from files."""
    context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        return context.dagScheduler().nextStageId()

    first_stage_id = get_next_stage_id()
    job()
    context.listenerBus().waitUntilEmpty()
    stages = map(
        context.statusStore().lastStageAttempt,
        range(first_stage_id, get_next_stage_id()),
    )
    return sum(stage.inputRecords() for stage in stages)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set Spark configs. On exit they reset to defaults, not to previous values."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order (float tolerance 1e-9)."""
    actual = _to_normalized_arrow(actual)
    expected = _to_normalized_arrow(expected)
    assert _describe_columns(actual) == _describe_columns(
        expected
    ), f"{_describe_columns(actual)} != {_describe_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _describe_columns(table: pa.Table) -> list[str]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [f"{field.name}: {format_type(field.type)}" for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort by non-float columns first so rounding errors do not misalign the compared rows."""
    columns = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
