"""Partitioned tables stored in plain directories, with atomic commits.

    <root>/<table>/<partition column>=<value>/part-*.parquet

A table's directory contains only its current rows, so any tool can read it. The files that one
write adds to a partition form a *fragment*. See `commits` for crash recovery.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import cache, cached_property, reduce
from math import ceil
from posixpath import dirname
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    input_file_name,
    lit,
    pmod,
    spark_partition_id,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from barsmith.operators.small import collect_distinct_periods
from barsmith.storage.commits import Commit, CommitRecord
from barsmith.storage.files import Folder, batched_listing, escape_glob
from barsmith.workspace import new_folder_path, temporary_table

_CONCURRENT_WRITES = 4
_ROWS_PER_RANGE = 500_000
# Smaller partitions do not justify a separate scan; larger ones are too big to sort in one task.
_MIN_UNSHUFFLED_ROWS = 10_000
_MAX_UNSHUFFLED_ROWS = 4_000_000
_FORMAT_OPTIONS = {"parquet": {"compression": "zstd"}}
# Stripping the task and file numbers from a file name gives its fragment ID.
_FILE_NUMBERS = re.compile(r"part-\d+|[.-]c\d+\..*")

# The partition directory value that Spark uses when the partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partitions = Iterable[object] | None


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    `columns` is a DDL string that includes the partition column. `partition_value` derives that
    column if incoming rows lack it. `merge` combines rows that share a key across fragments; if
    set, each write must contain at most one row per key. `merges_by_sort_key` declares that `merge`
    only combines rows with equal `sort_by` values. `shards` distributes each partition's rows
    across write tasks by the leading sort key, for tables with few partitions.
    """

    name: str
    columns: str
    sort_by: tuple[str, ...]
    partition_by: str | None = None
    partition_value: Callable[[], Column] | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None
    shards: int = 1
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    merges_by_sort_key: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def partition_columns(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def with_partition(self, rows: DataFrame) -> DataFrame:
        """Derive the partition column if it is missing."""
        if self.partition_value and self.partition_by not in rows.columns:
            return rows.withColumn(self.partition_by, self.partition_value())
        return rows

    def conform(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast the schema's columns, then append `extra_columns`."""
        cast_exprs = [
            f"cast(`{column.name}` AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in self.schema
        ]
        return self.with_partition(rows).selectExpr(*cast_exprs, *extra_columns)


class Store:
    """A collection of tables under one root directory.

    A DataFrame returned by `read` is valid until a commit replaces its underlying files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.path
        self.commits = CommitRecord(self.folder)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Return an empty store in the session's shared working directory."""
        return cls(spark, new_folder_path(spark, "store"))

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def has(self, table: Table) -> bool:
        """Return whether the table has been created or written, and not dropped since."""
        return table.name in self.commits.latest().tables

    def noted(self, key: str, default: Any = None) -> Any:
        """Return the latest committed metadata value for `key`."""
        return self.commits.latest().notes.get(key, default)

    def read(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Read a table or selected partitions, merging only those with multiple fragments."""
        if not table.merge:
            return self.read_unmerged(table, partitions)
        counts = self.fragments(table, partitions)
        compacted = {value for value, count in counts.items() if count == 1}
        if compacted == counts.keys():
            return self.read_unmerged(table, compacted)
        merged = table.conform(
            table.merge(self.read_unmerged(table, counts.keys() - compacted))
        )
        return (
            merged.unionByName(self.read_unmerged(table, compacted))
            if compacted
            else merged
        )

    def read_unmerged(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Read the rows as stored, without merging fragments."""
        return _scan(self, table, table.name, self._folders(table, partitions))

    def files(self, table: Table, partitions: Partitions = None) -> list[str]:
        """Return the table's data file paths, relative to the store root."""
        return [
            path
            for folder in self._folders(table, partitions)
            for path in _list_data_files(self, folder)
        ]

    def partitions(self, table: Table) -> set[str]:
        """Return the table's partition values from directory names, without listing files."""
        self.commits.latest()
        prefix = f"{table.name}/{table.partition_by}="
        return {
            path.removeprefix(prefix)
            for path in self.folder.glob(f"{escape_glob(prefix)}*")
        }

    def fragments(self, table: Table, partitions: Partitions = None) -> Counter[str]:
        """Count the fragments by partition value. An unpartitioned table has the value ""."""
        fragment_ids = {
            _FILE_NUMBERS.sub("", path) for path in self.files(table, partitions)
        }
        return Counter(
            dirname(fragment_id).partition("=")[2] for fragment_id in fragment_ids
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically if the block exits without an error."""
        staging_dir = self.folder.new_subfolder("_staging/change")
        try:
            with ExitStack() as exit_stack, ThreadPoolExecutor(
                _CONCURRENT_WRITES
            ) as pool:
                txn = Transaction(self, staging_dir, pool, exit_stack)
                yield txn
                txn.commit()
        finally:
            if self.commits.latest().staging != staging_dir:
                self.folder.delete(staging_dir)

    def save(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return its stored rows."""
        with self.transaction() as txn:
            txn.replace(table, rows)
        return self.read_unmerged(table)

    def _folders(self, table: Table, partitions: Partitions) -> list[str]:
        """Recover any interrupted commit, then list the existing table or partition directories."""
        self.commits.latest()
        if partitions is None or not table.partition_by:
            return self.folder.glob(escape_glob(table.name))
        prefix = f"{table.name}/{table.partition_by}="
        existing_dirs = self.folder.glob(f"{escape_glob(prefix)}*")
        return sorted(
            {f"{prefix}{value}" for value in partitions}.intersection(existing_dirs)
        )


@dataclass(frozen=True)
class StagedWrite:
    """An asynchronous write to a staging directory."""

    store: Store
    table: Table
    folder: str
    files: Future[list[str]]

    def rows(self) -> DataFrame:
        """Wait for the write and read it back, for use within the same transaction."""
        self.files.result()
        return _scan(self.store, self.table, self.folder, [self.folder]).drop(
            "fragment"
        )

    def partitions(self) -> set[str]:
        """Wait for the write to a partitioned table and return the partition values written."""
        return {
            dirname(path).partition("=")[2] for path in self.destinations().values()
        }

    def destinations(self) -> dict[str, str]:
        """Wait for the write and map each staged file to its destination path in the table."""
        return {
            path: self.table.name
            + re.sub("fragment=([^/]*)/", r"\1-", path[len(self.folder) :])
            for path in self.files.result()
        }


class Transaction:
    """An atomic set of changes to one or more tables, whose Spark jobs run concurrently.

    Changes are not visible through `store` until they are committed.
    """

    def __init__(
        self,
        store: Store,
        staging_dir: str,
        pool: ThreadPoolExecutor,
        exit_stack: ExitStack,
    ):
        self.store = store
        self._staging = staging_dir
        self._pool = pool
        self._staged = exit_stack
        self._before = store.commits.latest()
        self._tables = set(self._before.tables)
        self._notes = dict(self._before.notes)
        self._leaving: list[str] = []
        self._writes: list[StagedWrite] = []

    def append(
        self, table: Table, rows: DataFrame, fragment_by: str | None = None
    ) -> StagedWrite:
        """Append rows as one fragment, or as one per value of a date or numeric column."""
        return self._write(table, rows, fragment_by, clustered=False)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Partitions = None,
        clustered: bool = False,
    ) -> StagedWrite:
        """Overwrite the given partitions, or the whole table.

        Every file is sorted. If `clustered`, the files also cover disjoint ranges of the sort key,
        which costs a sampling pass and lets single-ticker queries skip most files.
        """
        self._leaving += self.store.files(table, partitions)
        return self._write(table, rows, None, clustered)

    def rewrite(
        self,
        table: Table,
        partitions: Sequence[str],
        row_counts: Mapping[str, int] | None = None,
    ) -> StagedWrite:
        """Compact each partition into one fragment whose files cover disjoint key ranges.

        `row_counts`, keyed by partition value, is only used to size tasks. If it does not cover
        every partition, the rows are counted first.
        """
        self._leaving += self.store.files(table, partitions)
        return self._save(
            table,
            _read_merged_by_range(self.store, table, partitions, row_counts or {}),
        )

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Upsert rows into a partitioned table by sort key, rewriting only files with matches.

        If the table has no `merge`, an incoming row replaces the existing one.
        """
        rows = self.stage(table.conform(rows))
        keys = list(table.sort_by)
        self.create(table)
        if not (partitions := collect_distinct_periods(rows, table.partition_by)):
            return
        file_col = substring_index(input_file_name(), "/", -2).alias("file")
        existing_keys = self.store.read_unmerged(table, partitions).select(
            *keys, file_col
        )
        matches = (
            existing_keys.join(rows, keys, "semi").select("file").distinct().collect()
        )
        matched_files = [f"{table.name}/{row.file}" for row in matches]
        existing_rows = _scan(self.store, table, table.name, matched_files)
        self._leaving += matched_files
        if table.merge:
            self.append(table, table.merge(existing_rows.unionByName(rows)))
        else:
            self.append(table, existing_rows.join(rows, keys, "anti").unionByName(rows))

    def create(self, *tables: Table) -> None:
        self._tables.update(table.name for table in tables)

    def drop(self, *tables: Table) -> None:
        for table in tables:
            self._leaving += self.store.files(table)
            self._tables.discard(table.name)

    def note(self, key: str, value: Any = True) -> None:
        """Add a small JSON value, such as job progress, to the commit metadata."""
        self._notes[key] = value

    def stage(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize rows for reuse in a temporary table, deleted when the transaction ends."""
        return self._staged.enter_context(temporary_table(rows, "staged", **options))

    def commit(self) -> None:
        """Wait for pending writes and publish the changes, if any."""
        all_moves, new_files = {}, []
        for write in self._writes:
            file_moves, table_name = write.destinations(), write.table.name
            new_files += file_moves.values()
            is_new_table = (
                table_name not in all_moves.values()
                and not self.store.folder.exists(table_name)
            )
            can_move_dir = is_new_table and not any(
                "fragment=" in path for path in file_moves
            )
            all_moves |= {write.folder: table_name} if can_move_dir else file_moves
        previous = self._before
        tables = sorted(self._tables)
        if (
            all_moves
            or self._leaving
            or (tables, self._notes) != (previous.tables, previous.notes)
        ):
            removals = [*self._leaving, previous.file_name]
            new_commit = Commit(
                previous.version + 1,
                tables,
                self._notes,
                self._staging,
                removals,
                all_moves,
            )
            self.store.commits.publish(new_commit, new_files)

    def _write(
        self, table: Table, rows: DataFrame, fragment_by: str | None, clustered: bool
    ) -> StagedWrite:
        if clustered:
            return self._save(table, _repartition_by_range(table, table.conform(rows)))
        # Casts and directory name columns increase row size, so apply them after the shuffle.
        if not fragment_by:
            return self._save(table, _repartition_by_folder(table, rows))
        rows = _repartition_by_folder(table, rows, fragment_by)
        fragment = concat_ws("-", lit("of"), col(fragment_by).cast("string"))
        return self._save(table, rows.withColumn("fragment", fragment), "fragment")

    def _save(
        self, table: Table, rows: DataFrame, *subpartition_columns: str
    ) -> StagedWrite:
        output_dir = f"{self._staging}/{len(self._writes)}"
        partition_columns = [*table.partition_columns, *subpartition_columns]
        writer = (
            table.conform(rows, *subpartition_columns)
            .sortWithinPartitions(*partition_columns, *table.sort_by)
            .write.format(table.format)
            .options(**{**_FORMAT_OPTIONS.get(table.format, {}), **table.options})
            .partitionBy(*partition_columns)
        )

        @inheritable_thread_target(rows.sparkSession)
        def write_files() -> list[str]:
            writer.save(f"{self.store.root}/{output_dir}")
            return _list_data_files(self.store, output_dir)

        self.create(table)
        self._writes.append(
            StagedWrite(self.store, table, output_dir, self._pool.submit(write_files))
        )
        return self._writes[-1]


def _repartition_by_folder(
    table: Table, rows: DataFrame, *fragment_columns: str
) -> DataFrame:
    """Rebalance rows into evenly sized tasks that each write to few directories.

    Fragment columns already split a partition across tasks, so sharding would only add more files.
    """
    rows = table.with_partition(rows)
    keys = [*table.partition_columns, *fragment_columns]
    if table.shards == 1 or fragment_columns:
        return rows.hint("rebalance", *keys)
    shard = pmod(xxhash64(table.sort_by[0]), lit(table.shards))
    return (
        rows.withColumn("shard", shard).hint("rebalance", *keys, "shard").drop("shard")
    )


def _repartition_by_range(
    table: Table, rows: DataFrame, row_count: int = 0
) -> DataFrame:
    """Range-partition by sort key, exceeding the default partition count for large inputs."""
    # If sort keys can repeat, break ties by input partition ID so duplicates do not cause skew.
    tiebreaker = [] if table.merge else [spark_partition_id()]
    keys = [*table.partition_columns, *table.sort_by, *tiebreaker]
    num_ranges = ceil(row_count / _ROWS_PER_RANGE)
    if num_ranges > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartitionByRange(num_ranges, *keys)
    return rows.repartitionByRange(*keys)


def _read_merged_by_range(
    store: Store, table: Table, partitions: Sequence[str], row_counts: Mapping[str, int]
) -> DataFrame:
    """Read partitions with one key range per task, minimizing shuffles.

    Rows with equal sort keys are merged within their range partition. For tables without `merge`,
    a partition that fits in one task is already a key range and is read without a shuffle.
    """
    # Reading the partitions lists all their files, so defer it until needed.
    read_stored = cache(lambda: store.read_unmerged(table, partitions))
    if all(value in row_counts for value in partitions):
        counts = [(value, row_counts[value]) for value in partitions]
    else:
        counts = read_stored().groupBy(*table.partition_columns).count().collect()
    total_rows = sum(entry[-1] for entry in counts)
    if table.merges_by_sort_key:
        return table.merge(_repartition_by_range(table, read_stored(), total_rows))
    if table.merge or not table.partition_by:
        return _repartition_by_range(table, store.read(table, partitions), total_rows)

    max_task_rows = min(
        total_rows // store.spark.sparkContext.defaultParallelism, _MAX_UNSHUFFLED_ROWS
    )
    unshuffled_counts = {
        str(value): n
        for value, n in counts
        if _MIN_UNSHUFFLED_ROWS <= n <= max_task_rows
    }
    unshuffled_partitions = [
        value for value in partitions if value in unshuffled_counts
    ]
    if not unshuffled_partitions:
        return _repartition_by_range(table, read_stored(), total_rows)
    folders = [
        f"{table.name}/{table.partition_by}={value}" for value in unshuffled_partitions
    ]
    dfs = [_scan(store, table, table.name, [folder]).coalesce(1) for folder in folders]
    if remaining_partitions := set(partitions).difference(unshuffled_partitions):
        remaining_df = store.read_unmerged(table, remaining_partitions)
        dfs.append(
            _repartition_by_range(
                table, remaining_df, total_rows - sum(unshuffled_counts.values())
            )
        )
    # Spark runs a union of only single-partition inputs as one task; an empty range prevents that.
    empty_df = store.spark.range(0).select(lit(None).cast(table.schema).alias("row"))
    return reduce(DataFrame.unionByName, dfs, empty_df.select("row.*"))


def _scan(store: Store, table: Table, base_path: str, paths: list[str]) -> DataFrame:
    if not paths:
        null_row = lit(None).cast(table.schema).alias("row")
        return store.spark.range(1).select(null_row).select("row.*").limit(0)
    reader = store.spark.read.format(table.format).schema(table.columns)
    reader = reader.options(**table.options, basePath=f"{store.root}/{base_path}")
    with batched_listing(store.spark):
        return reader.load([escape_glob(f"{store.root}/{path}") for path in paths])


def _list_data_files(store: Store, folder: str) -> list[str]:
    """List the files visible to readers, excluding names that start with `_` or `.`."""
    paths = store.folder.files(folder)
    return [path for path in paths if not re.search("/[_.]", path[len(folder) :])]
