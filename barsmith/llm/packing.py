"""Pack document pieces into training sequences with hierarchical best-fit bin packing.

Pieces are partitioned into groups of bounded size, and each group is packed by best-fit decreasing
(Ding et al., "Fewer truncations improve language modeling", ICML 2024). Nearly full bins are final.
The underfilled bins of several groups become the items of their parent, which packs them the same
way, up to the root of the tree. Packing uses only lengths; other columns are joined back last.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from barsmith.llm.memory import small_batches
from barsmith.llm.numbering import with_row_number
from barsmith.workspace import materialize

_PLACEMENTS_SCHEMA = (
    "key long, length long, group long, sequence_id long, offset long, finished boolean"
)


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Put each item, largest first, into the fullest bin that has room for it.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    # Bit r of `space_mask` is set if some bin has exactly r capacity remaining.
    bins_by_space, space_mask = defaultdict(list), 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if fit_mask := space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bins[item] = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space, bins[item] = capacity, item
        offsets[item] = capacity - free_space
        bins_by_space[free_space - size].append(bins[item])
        space_mask |= 1 << (free_space - size)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    group_pieces: int = 100_000,
    fan_in: int = 8,
    target_fill_ratio: float = 0.99,
    order_by: str | None = None,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length`, overwriting them if present.

    Each sequence holds at most `capacity`, contiguously from offset 0. A row whose length is null
    or outside 1 to `capacity` cannot be placed and gets nulls. Duplicate rows are placed
    separately, ties in length follow input order, and empty input returns an empty DataFrame.

    Pieces are hash-partitioned into groups by default. If `order_by` names a column, groups are
    consecutive ranges in that order and merge with adjacent groups, and sequence ids follow the
    order of each sequence's longest piece.

    Tasks are limited to roughly `group_pieces` pieces at every level: a group promotes its least
    filled bins, up to its share of the parent's limit, and finalises the rest as they are.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    payload = pieces.drop("sequence_id", "offset")
    keyed = payload.select(
        monotonically_increasing_id().alias("key"), struct("*").alias("row")
    )
    with small_batches(pieces.sparkSession):
        keyed = materialize(keyed, "pieces")

    num_groups = max(1, math.ceil(keyed.count() / group_pieces))
    items = keyed.withColumn("length", col("row.length").cast("long"))
    items = items.filter(col("length").between(1, capacity))
    if order_by:
        items = items.select("key", "length", col("row")[order_by].alias("order"))
        items = with_row_number(items, "sequence_id", "order", "key")
        group = expr(f"sequence_id div {group_pieces}")
    else:
        items = items.withColumn("sequence_id", col("key"))
        group = pmod(xxhash64("key"), lit(num_groups))
    initial_offset = lit(0).cast("long").alias("offset")
    pending = items.select(
        "key", "length", group.alias("group"), "sequence_id", initial_offset
    )

    finished = []
    while True:
        max_promoted = group_pieces // fan_in if num_groups > 1 else 0
        pack = partial(
            _pack_group, capacity, target_fill_ratio * capacity, max_promoted
        )
        level = pending.groupBy("group").applyInArrow(
            lambda table: pack(table), _PLACEMENTS_SCHEMA
        )
        level = materialize(level, "packing-level")
        finished.append(level.filter("finished"))
        if num_groups == 1:
            break
        num_groups = math.ceil(num_groups / fan_in)
        pending = level.filter("NOT finished").withColumn(
            "group", expr(f"group div {fan_in}")
        )

    placements = reduce(DataFrame.union, finished).select(
        "key", "sequence_id", "offset"
    )
    return keyed.join(placements, "key", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of placed pieces into one row per sequence.

    `doc_ids` and `offsets` mark where each document starts, for cross-document attention masking.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped = packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id")
    sequences = grouped.agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _pack_group(
    capacity: int, full: float, max_promoted: int, group: pa.Table
) -> pa.Table:
    """Pack a group's existing bins as items, and select which new bins to promote to the parent."""
    lengths = group["length"].to_numpy()
    sequence_ids, item_indices = np.unique(
        group["sequence_id"].to_numpy(), return_inverse=True
    )
    bins, offsets = best_fit_decreasing(
        np.bincount(item_indices, lengths).astype(np.int64), capacity
    )
    piece_bins = bins[item_indices]

    bin_loads = np.bincount(piece_bins, lengths)
    bins_by_load = np.argsort(bin_loads, kind="stable")
    is_promoted = (bin_loads[bins_by_load] < full) & (
        np.cumsum(np.bincount(piece_bins)[bins_by_load]) <= max_promoted
    )
    return pa.table(
        {
            "key": group["key"],
            "length": lengths,
            "group": group["group"],
            "sequence_id": sequence_ids[piece_bins],
            "offset": group["offset"].to_numpy() + offsets[item_indices],
            "finished": ~np.isin(piece_bins, bins_by_load[is_promoted]),
        }
    )
