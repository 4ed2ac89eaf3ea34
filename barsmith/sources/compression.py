"""Codec detection and decompression for text files."""

from __future__ import annotations

import io
import posixpath
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs

# Each codec's magic bytes, and the file extensions Spark uses to infer it.
_MAGIC_BYTES = {
    b"\x28\xb5\x2f\xfd": "zstd",
    b"\x50\x2a\x4d\x18": "zstd",
    b"\x1f\x8b": "gzip",
    b"BZh": "bz2",
}
_EXTENSIONS = {".zst": "zstd", ".zstd": "zstd", ".gz": "gzip", ".bz2": "bz2"}
_UNSUPPORTED_EXTENSIONS = (".deflate", ".lz4", ".snappy", ".xz", ".zip")

_BATCH_BYTES = 4 << 20


def infer_codec_from_name(file_name: str) -> str | None:
    extension = posixpath.splitext(file_name)[1]
    if extension in _UNSUPPORTED_EXTENSIONS:
        raise ValueError(f"{file_name}: only zstd, gzip and bzip2 can be read")
    return _EXTENSIONS.get(extension)


def detect_codec(stream: io.IOBase) -> str | None:
    """Detect the codec from magic bytes. The stream must be unread and support `peek`."""
    prefix = stream.peek(4)
    return next(
        (codec for magic, codec in _MAGIC_BYTES.items() if prefix.startswith(magic)),
        None,
    )


def open_decompressed(stream: io.IOBase) -> io.BufferedReader:
    codec = detect_codec(stream)
    return io.BufferedReader(
        pa.CompressedInputStream(stream, codec) if codec else stream
    )


def read_lines(
    filesystem: pyarrow.fs.FileSystem,
    root: str,
    names: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield file lines in batches of a few megabytes. Each input `id` is an index into `names`."""
    for name in (
        names[index] for batch in batches for index in batch["id"].to_pylist()
    ):
        with filesystem.open_input_stream(f"{root}/{name}", compression=None) as stream:
            reader = open_decompressed(io.BufferedReader(stream))
            while lines := [
                line.removesuffix(b"\n") for line in reader.readlines(_BATCH_BYTES)
            ]:
                yield pa.record_batch(
                    {"file_name": pa.repeat(name, len(lines)), "line": lines}
                )
