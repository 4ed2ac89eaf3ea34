"""Compaction of fragmented partitions into a small number of sorted files.

Partial bars that share a key are merged; other tables keep every row. New files become visible to
readers only on commit, so an interrupted job loses at most the work since its last commit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched, zip_longest

from barsmith.storage.store import Store, Table


def compact(
    store: Store,
    tables: Sequence[Table],
    min_fragments: int = 2,
    partitions_per_commit: int = 128,
    row_counts: Mapping[str, Mapping[str, int]] | None = None,
) -> None:
    """Rewrite each partition with at least `min_fragments` fragments as one sorted run of files.

    Tasks are sized by partition row count. Callers that already have current counts can pass
    `row_counts`, keyed by table name and partition value, to avoid a scan of each table.
    """
    row_counts = row_counts or {}

    def find_fragmented_partitions(table: Table) -> list[str]:
        fragment_counts = store.fragments(table)
        return sorted(
            partition
            for partition in fragment_counts
            if fragment_counts[partition] >= min_fragments
        )

    for batches in zip_longest(
        *(
            batched(find_fragmented_partitions(table), partitions_per_commit)
            for table in tables
        )
    ):
        with store.transaction() as txn:
            for table, partitions in zip(tables, batches):
                if partitions:
                    txn.rewrite(table, partitions, row_counts.get(table.name))
