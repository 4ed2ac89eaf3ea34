"""Helpers to limit the memory that Python workers use outside the executor heap."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to 4 MB within the context, unless the session already sets a limit.

    By default a batch of long texts takes up to 64 MB, and is buffered several times in transit.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is not None:
        yield
        return
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    try:
        yield
    finally:
        spark.conf.unset(_ARROW_BATCH_BYTES_CONF)


def release_freed_memory() -> None:
    """Release unused memory that the Arrow and NumPy allocators each retain and cannot share."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
