"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results are written there as Parquet. They outlive any executor, and Spark knows their
real size when it plans the next step.
"""

from __future__ import annotations

import re
import sys
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from barsmith.storage.files import Folder, escape_glob


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="barsmith-"))
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{_get_package_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to Parquet and read it back to truncate its lineage."""
    return _write_and_read(df, new_folder_path(df.sparkSession, prefix))


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Create a shared folder that is deleted when the context exits."""
    return Folder(spark, _get_package_folder(spark)).temporary_subfolder(prefix)


@contextmanager
def temporary_table(df: DataFrame, prefix: str, **options: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the context exits."""
    with temporary_folder(df.sparkSession, prefix) as path:
        yield _write_and_read(df, path, **options)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _get_package_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/barsmith"


def _write_and_read(df: DataFrame, path: str, **options: str) -> DataFrame:
    df.write.options(**options).parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
