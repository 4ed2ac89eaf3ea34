"""Tiles of similar sets, delta-encoded against a pivot set.

The pivot's intersection sizes with another tile are computed once. Each member's intersection sizes
are then derived by looking up only the few elements it adds to or removes from the pivot.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from barsmith.llm.arrays import (
    lengths_to_offsets,
    ranges,
    row_sums,
    lengths_to_row_indices,
)


class Tile(NamedTuple):
    """A group of sets, delta-encoded against a pivot.

    Member `i` differs from the pivot in `lengths[i]` elements, added (+1) or removed (-1). `sizes`
    includes elements unique to a set, which are not stored. `copies` is the document count per set.
    """

    sizes: np.ndarray
    copies: np.ndarray
    pivot: np.ndarray
    lengths: np.ndarray
    elements: np.ndarray
    signs: np.ndarray


class TileLinks(NamedTuple):
    """Linked document counts for each member of two tiles, and a spanning forest of the links."""

    left_counts: np.ndarray
    right_counts: np.ndarray
    edges: np.ndarray


def build_tile(
    sizes: np.ndarray, copies: np.ndarray, elements: np.ndarray, lengths: np.ndarray
) -> Tile:
    """Delta-encode sets, using the member closest to the majority-vote set as the pivot."""
    distinct, inverse, frequencies = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    member_ids = lengths_to_row_indices(lengths)
    votes = np.where(2 * frequencies > len(lengths), 1, -1)
    in_pivot = np.zeros(len(distinct), bool)
    in_pivot[inverse[member_ids == row_sums(votes[inverse], lengths).argmax()]] = True
    pivot = distinct[in_pivot]
    is_shared = in_pivot[inverse]

    is_missing = np.ones((len(lengths), len(pivot)), bool)
    is_missing[member_ids[is_shared], (np.cumsum(in_pivot) - 1)[inverse[is_shared]]] = (
        False
    )
    removal_members, removed_idx = is_missing.nonzero()
    delta_members = np.concatenate([member_ids[~is_shared], removal_members])
    by_member = np.argsort(delta_members, kind="stable")
    return Tile(
        sizes,
        copies,
        pivot,
        np.bincount(delta_members, minlength=len(lengths)),
        np.concatenate([elements[~is_shared], pivot[removed_idx]])[by_member],
        np.repeat([1, -1], [len(delta_members) - len(removed_idx), len(removed_idx)])[
            by_member
        ],
    )


def iter_intersection_sizes(left: Tile, right: Tile) -> Iterator[np.ndarray]:
    """For each member of `left`, yield its intersection sizes with all members of `right`."""
    base_overlap = len(np.intersect1d(left.pivot, right.pivot, assume_unique=True))
    pivot_overlaps = base_overlap + _overlap_delta_from_pivot(right, left.pivot)

    by_element = np.argsort(right.elements)
    sorted_elements = right.elements[by_element]
    signs = right.signs[by_element]
    right_members = lengths_to_row_indices(right.lengths)[by_element]
    starts = np.searchsorted(sorted_elements, left.elements)
    counts = np.searchsorted(sorted_elements, left.elements, "right") - starts

    offsets = lengths_to_offsets(left.lengths)
    for member, delta in enumerate(_overlap_delta_from_pivot(left, right.pivot)):
        member_slice = slice(offsets[member], offsets[member + 1])
        matches = ranges(starts[member_slice], counts[member_slice])
        corrections = (
            np.repeat(left.signs[member_slice], counts[member_slice]) * signs[matches]
        )
        yield pivot_overlaps + delta + np.bincount(
            right_members[matches], corrections, len(right.sizes)
        )


def link_tiles(left: Tile, right: Tile, threshold_pct: int) -> TileLinks:
    """Link members with Jaccard similarity of at least `threshold_pct`, without enumerating pairs.

    The edges form a spanning forest, so there are fewer edges than members. In a self-join, no
    member links to itself, and both sides hold the full counts.
    """
    left_counts = np.zeros_like(left.sizes)
    right_counts = np.zeros_like(right.sizes)
    component_ids = np.arange(len(right.sizes))
    edges = []
    for member, overlaps in enumerate(iter_intersection_sizes(left, right)):
        is_linked = 100 * overlaps >= threshold_pct * (
            left.sizes[member] + right.sizes - overlaps
        )
        if left is right:
            is_linked[member] = False
        if not is_linked.any():
            continue
        left_counts[member] = right.copies[is_linked].sum()
        right_counts[is_linked] += left.copies[member]
        is_linked_root = np.zeros(len(component_ids), bool)
        is_linked_root[component_ids[is_linked]] = True
        roots = np.flatnonzero(is_linked_root)
        edges += [(member, root) for root in roots]
        component_ids[is_linked_root[component_ids]] = roots[0]
    return TileLinks(
        left_counts, right_counts, np.array(edges, np.int64).reshape(-1, 2)
    )


def _overlap_delta_from_pivot(tile: Tile, sorted_set: np.ndarray) -> np.ndarray:
    """Return each member's overlap with `sorted_set` minus the pivot's overlap with it."""
    in_set = (
        sorted_set.take(np.searchsorted(sorted_set, tile.elements), mode="clip")
        == tile.elements
    )
    return row_sums(tile.signs * in_set, tile.lengths)
