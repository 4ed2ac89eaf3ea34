"""Build compact profiles of each document's word shingle set for the similarity join."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barsmith.llm.arrays import (
    lengths_to_offsets,
    row_sums,
    sorted_distinct,
    hash_windows,
)
from barsmith.llm.word_blocks import WordBlock, map_blocks_with_corpus_counts

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "family": pa.int64(),
        "oddness": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "shared": pa.list_(pa.int64()),
    }
)


def build_shingle_profiles(
    blocks: DataFrame, width: int, threshold_pct: int
) -> DataFrame:
    """Return the `doc_id`, shingle set `size` and profile of each document in the word blocks.

    Shingles are 64-bit hashes, ordered by corpus-wide document frequency. A set that shares less
    than `threshold_pct` percent of its shingles with other documents cannot match, so its remaining
    columns are null. This prunes most of a corpus from the join. Candidate sets also have:

    - `fingerprint`: a hash of the set. The columns below are set once per fingerprint per block.
    - `shared`: the shingles that may occur in other documents, sorted by hash.
    - `prefix`: the rarest shared shingles, rarest first. Similar sets have overlapping prefixes.
    - `family`: a representative shingle that near-duplicates tend to have in common.
    - `oddness`: the number of rare shingles, a measure of how far the set deviates from its family.
    """
    # Count shingles by their leading bits only. Collisions overcount fewer than 1% of shingles,
    # which adds a little downstream work but cannot cause false negatives.
    num_words = blocks.agg(F.sum("size")).first()[0] or 0
    hash_mask = np.uint64(2**64 - 2 ** max(0, 57 - num_words.bit_length()))

    def count_shingles(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            np.concatenate(_build_shingle_sets(block, width)) & hash_mask,
            return_counts=True,
        )

    def profile_block(block: WordBlock, corpus_counts: np.ndarray) -> pa.Table:
        sets = _build_shingle_sets(block, width)
        sizes = np.array([len(shingles) for shingles in sets])
        keys = np.concatenate(sets) & hash_mask
        shared_keys = pd.Index(sorted_distinct(keys)[corpus_counts > 1])
        doc_freqs = np.append(corpus_counts[corpus_counts > 1], 1)[
            shared_keys.get_indexer(keys)
        ]
        is_candidate = (sizes > 0) & (
            100 * row_sums(doc_freqs > 1, sizes) >= threshold_pct * sizes
        )

        rows = [
            {"doc_id": doc_id, "size": size}
            for doc_id, size in zip(block.doc_ids.to_pylist(), sizes)
        ]
        offsets = lengths_to_offsets(sizes)
        seen_fingerprints = set()
        for i in np.flatnonzero(is_candidate):
            rows[i]["fingerprint"] = fingerprint = xxhash.xxh3_128_digest(sets[i])
            if fingerprint not in seen_fingerprints:
                seen_fingerprints.add(fingerprint)
                rows[i] |= _profile_shingle_set(
                    sets[i], doc_freqs[offsets[i] : offsets[i + 1]], threshold_pct
                )
        return pa.Table.from_pylist(rows, _PROFILE_SCHEMA)

    return map_blocks_with_corpus_counts(
        blocks, count_shingles, profile_block, from_arrow_schema(_PROFILE_SCHEMA)
    )


def _build_shingle_sets(block: WordBlock, width: int) -> list[np.ndarray]:
    word_hashes = block.hashes[block.ids]
    offsets = lengths_to_offsets(block.lengths).tolist()
    window_hashes = hash_windows(word_hashes, width)
    return [
        (
            sorted_distinct(window_hashes[start : stop - width + 1])
            if stop - start >= width
            else hash_windows(word_hashes[start:stop], width)[:1]
        )
        for start, stop in zip(offsets, offsets[1:])
    ]


def _profile_shingle_set(
    shingles: np.ndarray, doc_freqs: np.ndarray, threshold_pct: int
) -> dict:
    min_overlap = -(-threshold_pct * len(shingles) // 100)
    shared = shingles[doc_freqs > 1].view(np.int64)
    doc_freqs = doc_freqs[doc_freqs > 1]
    prefix_idx = np.argsort(doc_freqs, kind="stable")[: len(shared) - min_overlap + 1]
    # Shingles about as frequent as the last prefix shingle represent the text near-duplicates share,
    # so their minimum hash is stable. Rarer shingles are edits; more frequent ones are boilerplate.
    reference_freq = doc_freqs[prefix_idx[-1]]
    return {
        "family": shared[
            (2 * doc_freqs >= reference_freq) & (doc_freqs <= 2 * reference_freq)
        ].min(),
        "oddness": len(shingles) - np.count_nonzero(2 * doc_freqs >= reference_freq),
        "prefix": shared[prefix_idx],
        "shared": shared,
    }
