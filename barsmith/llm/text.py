"""Text utilities for Spark columns and for Arrow arrays inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Lowercasing applies to A-Z only, so results do not depend on the Unicode version.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    regexp_count,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from barsmith.llm.arrays import lengths_to_offsets, row_sums, run_start_mask
from barsmith.llm.memory import release_freed_memory

# Added to each row's size estimate so that batches of empty texts are bounded too.
_ROW_OVERHEAD_BYTES = 64


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def word_count(column: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return regexp_count(sanitize_text(column), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def alias_passthrough_columns(df: DataFrame, *exclude: str) -> DataFrame:
    """Alias all columns not in `exclude` so that operators cannot overwrite them."""
    return df.toDF(*_get_passthrough_aliases(df, exclude))


def restore_passthrough_columns(
    df: DataFrame, original_df: DataFrame, *exclude: str
) -> DataFrame:
    """Undo `alias_passthrough_columns(original_df, *exclude)` and drop any columns added since."""
    return df.select(_get_passthrough_aliases(original_df, exclude)).toDF(
        *original_df.columns
    )


def with_text_metrics(
    df: DataFrame,
    column: str,
    compute_metrics: Callable[[pa.Array], Sequence[np.ndarray]],
    schema: str,
    batch_bytes: int,
) -> DataFrame:
    """Add the columns in `schema` by running `compute_metrics` on batches of about `batch_bytes`.

    Only the text column is sent to Python. Existing columns with the same names are replaced.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(struct_type))

    @arrow_udf(struct_type)
    def metrics_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts, batch_bytes):
                values = zip(compute_metrics(chunk), arrow_fields, strict=True)
                columns = [pa.array(value, field.type) for value, field in values]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # Wrap the UDF in a generator so it is evaluated only once, even if a filter uses its output.
    metrics = inline(array(metrics_udf(sanitize_text(column))))
    return df.drop(*struct_type.names).select("*", metrics)


def slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[pa.Array]:
    """Split an array into slices of about `slice_bytes` each, keeping every text intact."""
    offsets = lengths_to_offsets(_estimate_row_bytes(texts))[:-1]
    starts = np.flatnonzero(run_start_mask(offsets // slice_bytes)).tolist()
    return [texts[start:stop] for start, stop in zip(starts, [*starts[1:], len(texts)])]


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about `batch_bytes` of `text`, keeping every text intact."""
    pending, pending_bytes = [], 0
    for batch in batches:
        offsets = lengths_to_offsets(_estimate_row_bytes(batch["text"]))
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + batch_bytes - pending_bytes),
                len(batch),
            )
            pending.append(batch[start:stop])
            pending_bytes += offsets[stop] - offsets[start]
            start = stop
            if pending_bytes >= batch_bytes:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
                release_freed_memory()
    if pending:
        yield pa.concat_batches(pending)
        release_freed_memory()


class TokenizedTexts(NamedTuple):
    """The words in a batch of texts, dictionary-encoded against a shared vocabulary."""

    ids: np.ndarray
    lengths: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace. Texts must not be null."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
    lengths = row_sums(is_word, pc.list_value_length(parts).to_numpy())
    return TokenizedTexts(ids[is_word], lengths, encoded.dictionary)


def hash_strings(strings: Sequence[str | bytes]) -> np.ndarray:
    """Return a 64-bit hash of each string's UTF-8 bytes."""
    encoded = (value.encode() if isinstance(value, str) else value for value in strings)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the byte length of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the character count of each text."""
    utf32_bytes = to_utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy().astype(
        np.int64
    )


def split_at_boundaries(
    data: np.ndarray, lengths: np.ndarray, split_mask: np.ndarray
) -> TokenizedTexts:
    """Split `to_utf8_bytes` output before each byte flagged in `split_mask`, keeping all bytes."""
    offsets = lengths_to_offsets(lengths)
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_string(), len(bounds) - 1, buffers
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(bounds, offsets))
    return TokenizedTexts(encoded.indices.to_numpy(), counts, encoded.dictionary)


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES


def _get_passthrough_aliases(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    return [
        name if name in exclude else f"wrapped_{i}" for i, name in enumerate(df.columns)
    ]
