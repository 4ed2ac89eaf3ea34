"""Helpers for ragged arrays, stored as flat values and row offsets."""

from __future__ import annotations

import numpy as np
import zstandard

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each row with a 64-bit accumulator. Empty rows sum to 0."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like `np.unique`, but always sort-based, which is faster when most values are distinct."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated 64-bit hashes after appending one value to each sequence."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * _HASH_MULTIPLIER
    mixed += values
    mixed *= _HASH_MULTIPLIER
    return mixed


def hash_windows(values: np.ndarray, width: int, seed: int = 1) -> np.ndarray:
    """Hash each sliding window of `width` values. Windows are truncated at the end of the array."""
    hashes = np.full(len(values), seed, np.uint64)
    for shift in range(min(width, len(values))):
        stop = len(values) - shift
        hashes[:stop] = extend_hash(hashes[:stop], values[shift:])
    return hashes


def full_window_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions where a window of `width` values fits in one row."""
    offsets = lengths_to_offsets(lengths)
    mask = np.ones(offsets[-1], bool)
    for offset_from_end in range(1, width):
        mask[offsets[1:][lengths >= offset_from_end] - offset_from_end] = False
    return mask


def compress(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with Zstandard."""
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    chunks = [bytes([byte_width])]
    for plane in planes:
        chunks += [
            compressor.compress(plane.tobytes()),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, compressor.flush()])


def decompress(data: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decode the output of `compress` into signed or unsigned 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel().view(dtype)
