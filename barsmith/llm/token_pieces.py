"""Tokenize documents and split those that exceed the training sequence length."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from barsmith.llm.arrays import (
    lengths_to_offsets,
    ranges,
    row_sums,
    lengths_to_row_indices,
)
from barsmith.llm.text import (
    slice_by_bytes,
    rebatch,
    split_at_boundaries,
    to_utf8_bytes,
    sanitize_text,
)

_PIECES_SCHEMA = "piece int, start long, length long, ids binary"
_BATCH_BYTES = 12 << 20
_BYTES_PER_CALL = 64 << 10
_WORDS_PER_INPUT = 128
_WORDS_PER_BATCH = 1 << 16


class TokenEncoder:
    """Produces the same token IDs as a `tokenizers` tokenizer, without adding special tokens.

    Plain byte-level tokenizers never merge a word with its trailing whitespace. For these, each
    distinct word in a batch is encoded once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not getattr(tokenizer.model, "continuing_subword_prefix", None)
            and not getattr(tokenizer.model, "end_of_word_suffix", None)
            and all(symbol in vocabulary for symbol in ByteLevel.alphabet())
            and all(
                all("!" <= character <= "~" for character in token.content)
                and not (token.lstrip or token.rstrip or token.single_word)
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        # Each character of a byte-level token represents one input byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count of each text."""
        data, lengths = to_utf8_bytes(texts)
        if not (self._by_words and len(data)):
            return self._encode_each(texts)
        words = split_at_boundaries(data, lengths, _word_end_mask(data))
        ids, bounds = self._encode_words(words.vocabulary)
        counts = np.diff(bounds)
        word_chunks = np.split(
            words.ids, range(_WORDS_PER_BATCH, len(words.ids), _WORDS_PER_BATCH)
        )
        token_chunks = [
            ids[ranges(bounds[chunk], counts[chunk])] for chunk in word_chunks
        ]
        return np.concatenate(token_chunks), row_sums(counts[words.ids], words.lengths)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode multiple words per input, then recover each word's token offset by byte length."""
        data, lengths = to_utf8_bytes(words)
        offsets = lengths_to_offsets(lengths)
        can_concat = _word_end_mask(data)[offsets[:-1]] & (
            np.arange(len(words)) % _WORDS_PER_INPUT > 0
        )
        bounds = offsets[np.append(~can_concat, True)]
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        ids, _ = self._encode_each(
            pa.Array.from_buffers(words.type, len(bounds) - 1, buffers)
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        for chunk in slice_by_bytes(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            ids += [np.array(encoding.ids, "<u4") for encoding in encodings]
        return np.concatenate(ids), np.array([len(token_ids) for token_ids in ids])


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    eos_token_id: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each full `text`, append `eos_token_id`, and split into pieces of `max_tokens`.

    Only a document's first piece may be shorter. Each output row has the columns in `keep`, the
    `piece` index, its `start` token offset in the document, its `length`, and its token `ids` as
    little-endian 32-bit integers.

    Null or empty text yields only the EOS token. Duplicate rows are each encoded, document IDs may
    be null, other columns are ignored, and empty input yields empty output. The tokenizer file's
    contents are serialized with the tasks.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = TokenEncoder(tokenizer_json)
        for batch in rebatch(batches, _BATCH_BYTES):
            ids, token_counts = encoder.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(token_counts), eos_token_id)
            piece_counts = token_counts // max_tokens + 1
            row_idx, piece_idx = lengths_to_row_indices(piece_counts), ranges(
                np.zeros_like(piece_counts), piece_counts
            )
            ends = (token_counts % max_tokens + 1)[row_idx] + piece_idx * max_tokens
            lengths = np.minimum(ends, max_tokens)
            buffers = [
                None,
                pa.py_buffer(4 * lengths_to_offsets(lengths)),
                pa.py_buffer(ids),
            ]
            packed_ids = pa.Array.from_buffers(pa.large_binary(), len(row_idx), buffers)
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row_idx) for name in keep},
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": packed_ids.cast(pa.binary()),
                }
            )

    schema = StructType(
        [*documents.select(*keep).schema, *StructType.fromDDL(_PIECES_SCHEMA)]
    )
    return documents.select(*keep, sanitize_text().alias("text")).mapInArrow(
        tokenize_partition, schema
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Flag each space or line feed that follows a known non-whitespace character.

    Only visible ASCII and two-byte characters from U+00C0 onward are treated as non-whitespace.
    """
    after_non_space = np.zeros(len(data), bool)
    after_non_space[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    after_non_space[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    return after_non_space & ((data == 0x20) | (data == 0x0A))
