"""Encode a corpus as word blocks and compute exact corpus-wide counts for each block.

Counting n-grams with one Spark row each, and joining the counts back, shuffles many times the size
of the corpus. Instead, each block sends its distinct keys, sorted and compressed, to the shards
that own their hash ranges, and receives their totals in the same order. Even a heavily skewed key
is sent only once per block, nothing is broadcast, and no key is dropped.

With very many shards, a block would have only a few keys per shard. Requests then go through
intermediate aggregation stages, where each shard merges a wide key range from a subset of the
blocks and forwards the combined request.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from barsmith.llm.arrays import compress, decompress, lengths_to_offsets
from barsmith.llm.memory import release_freed_memory, small_batches
from barsmith.llm.text import hash_strings, rebatch, split_words, sanitize_text
from barsmith.workspace import temporary_table

BLOCK_BYTES = 10 << 20
SHARD_KEYS = 1_500_000
MAX_FAN_OUT = 4096

_BLOCK_SCHEMA = (
    "doc_ids array<long>, counted array<boolean>, lengths binary, ids binary, vocabulary binary, "
    "size long"
)
_REQUEST_SCHEMA = "shard long, sender long, first long, gaps binary, counts binary"
_RESPONSE_SCHEMA = "shard long, sender long, totals binary"
# Each row is megabytes in size and already compressed.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class WordBlock(NamedTuple):
    """Whole documents as lowercased words; `hashes[ids]` identifies each word across blocks."""

    doc_ids: pa.Array
    counted: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    hashes: np.ndarray


@contextmanager
def word_blocks(
    documents: DataFrame, is_counted: Column, block_bytes: int = BLOCK_BYTES
) -> Iterator[DataFrame]:
    """Yield a temporary table of documents encoded as blocks of about `block_bytes` of text.

    `is_counted` flags the documents to include in statistics. Blocks are written to shared
    storage so that a retried task reads exactly the same block.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_encode_block, rebatch(batches, block_bytes))

    sanitized = documents.select(
        col("doc_id").cast("long"),
        coalesce(is_counted, lit(False)).alias("counted"),
        sanitize_text().alias("text"),
    )
    block_id = xxhash64(monotonically_increasing_id())
    blocks = sanitized.mapInArrow(encode_batches, _BLOCK_SCHEMA).withColumn(
        "block", block_id
    )
    with (
        small_batches(documents.sparkSession),
        temporary_table(blocks, "word-blocks", **_PARQUET_OPTIONS) as stored_blocks,
    ):
        yield stored_blocks


def map_blocks(
    blocks: DataFrame, map_fn: Callable[[int, WordBlock], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `map_fn` to each block's ID and decoded contents, and return the resulting rows."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield map_fn(
                    batch["block"][row_index].as_py(), _decode_block(batch, row_index)
                )

    return blocks.mapInArrow(map_batches, schema)


def map_blocks_with_corpus_counts(
    blocks: DataFrame,
    count_fn: Callable[[WordBlock], tuple[np.ndarray, np.ndarray]],
    finalize_fn: Callable[[WordBlock, np.ndarray], pa.Table],
    schema: str | StructType,
    keys_per_word: int = 1,
) -> DataFrame:
    """Aggregate counts across the corpus, then apply `finalize_fn` to each block and its totals.

    `count_fn` returns a block's distinct 64-bit keys in ascending order, and a count for each.
    `finalize_fn` receives the corpus totals for those keys. The number of shards scales with the
    corpus, so shard size stays constant.
    """
    corpus_size = blocks.agg(F.sum("size")).first()[0] or 0
    num_shards = max(1, math.ceil(corpus_size * keys_per_word / SHARD_KEYS))
    depth = max(1, math.ceil(math.log(num_shards, MAX_FAN_OUT)))
    fan_out = math.ceil(num_shards ** (1 / depth))
    stages = [
        _AggregationStage(fan_out**i, fan_out ** (depth - i))
        for i in range(1, depth + 1)
    ]

    def build_requests(block_id: int, block: WordBlock) -> pa.RecordBatch:
        return stages[0].requests(block_id, *count_fn(block))

    def finalize(encoded: pa.Table, responses: pa.Table) -> pa.Table:
        result = finalize_fn(_decode_block(encoded, 0), _decode_responses(responses))
        release_freed_memory()
        return result

    responses = _resolve_count_requests(
        map_blocks(blocks, build_requests, _REQUEST_SCHEMA), stages[1:]
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(finalize, schema)
    )


class _AggregationStage(NamedTuple):
    """A stage that shards requests into `ranges` key ranges for each of `groups` sender groups."""

    ranges: int
    groups: int

    def requests(
        self, sender: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        range_ids, starts = np.unique(
            keys // np.uint64((2**64 - 1) // self.ranges), return_index=True
        )
        slices = [slice(*bounds) for bounds in zip(starts, [*starts[1:], len(keys)])]
        return pa.record_batch(
            {
                "shard": range_ids.astype(np.int64) * self.groups
                + sender % self.groups,
                "sender": np.full(len(slices), sender),
                "first": keys[starts].view(np.int64),
                "gaps": pa.array(
                    [compress(np.diff(keys[span])) for span in slices], pa.binary()
                ),
                "counts": pa.array(
                    [compress(counts[span]) for span in slices], pa.binary()
                ),
            }
        )


class _ShardCounts:
    """The distinct keys in a shard's requests, and their summed counts."""

    def __init__(self, requests: pa.Table):
        first_keys = requests["first"].to_numpy().view(np.uint64)
        request_keys = [
            np.cumsum(np.append(first_key, decompress(deltas.as_py(), np.uint64)))
            for first_key, deltas in zip(first_keys, requests["gaps"])
        ]
        self._addresses = requests.select(["shard", "sender"])
        self._ends = lengths_to_offsets([len(chunk) for chunk in request_keys])[1:-1]
        self.keys, self._slots = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )
        counts = np.concatenate(
            [decompress(chunk) for chunk in requests["counts"].to_pylist()]
        )
        self.counts = np.bincount(self._slots, counts).astype(np.int64)

    def answers(self, totals: np.ndarray) -> pa.Table:
        chunks = [
            compress(chunk) for chunk in np.split(totals[self._slots], self._ends)
        ]
        return self._addresses.append_column("totals", pa.array(chunks, pa.binary()))


def _resolve_count_requests(
    requests: DataFrame, next_stages: Sequence[_AggregationStage]
) -> DataFrame:
    """Return corpus totals for each request, recursing through any remaining aggregation stages."""

    def respond(shard_requests: pa.Table) -> pa.Table:
        merged = _ShardCounts(shard_requests)
        return merged.answers(merged.counts)

    def forward_requests(shard_requests: pa.Table) -> pa.Table:
        merged = _ShardCounts(shard_requests)
        return pa.table(
            next_stages[0].requests(
                shard_requests["shard"][0].as_py(), merged.keys, merged.counts
            )
        )

    def forward_responses(
        shard_requests: pa.Table, shard_responses: pa.Table
    ) -> pa.Table:
        return _ShardCounts(shard_requests).answers(_decode_responses(shard_responses))

    shards = requests.groupBy("shard")
    if not next_stages:
        return shards.applyInArrow(respond, _RESPONSE_SCHEMA)
    responses = _resolve_count_requests(
        shards.applyInArrow(forward_requests, _REQUEST_SCHEMA), next_stages[1:]
    )
    return shards.cogroup(responses.groupBy("sender")).applyInArrow(
        forward_responses, _RESPONSE_SCHEMA
    )


def _decode_responses(responses: pa.Table) -> np.ndarray:
    chunks = [
        decompress(chunk) for chunk in responses.sort_by("shard")["totals"].to_pylist()
    ]
    return np.concatenate([np.zeros(0, np.int64), *chunks])


def _encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(batch["text"]))
    # Frequent words get small IDs, which compress better.
    frequency_order = np.argsort(
        -np.bincount(words.ids, minlength=len(words.vocabulary))
    )
    vocabulary = " ".join(words.vocabulary.take(frequency_order).to_pylist())
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "counted": pa.ListArray.from_arrays([0, len(batch)], batch["counted"]),
            "lengths": [compress(words.lengths)],
            "ids": [compress(np.argsort(frequency_order)[words.ids])],
            "vocabulary": [zstandard.compress(vocabulary.encode())],
            "size": [len(words.ids) + len(batch)],
        }
    )


def _decode_block(encoded: pa.RecordBatch | pa.Table, row_index: int) -> WordBlock:
    return WordBlock(
        encoded["doc_ids"][row_index].values,
        encoded["counted"][row_index].values.to_numpy(zero_copy_only=False),
        decompress(encoded["lengths"][row_index].as_py()),
        decompress(encoded["ids"][row_index].as_py()).astype(np.int32),
        hash_strings(
            zstandard.decompress(encoded["vocabulary"][row_index].as_py()).split(b" ")
        ),
    )
