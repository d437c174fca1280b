"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ratebook.sources.files import Folder

_PREFIX = "ratebook-scratch"
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratebook-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back. By default, the files last until application exit.

    This truncates the lineage like `checkpoint()`. Using Parquet also enables column pruning
    downstream and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    scratch_dir = _scope.get() or Folder(
        spark, get_checkpoint_dir(spark)
    ).child_until_exit(_PREFIX)
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that creates a temporary directory on shared storage and deletes it on exit."""
    return Folder(spark, get_checkpoint_dir(spark)).temporary_child(_PREFIX)


@contextmanager
def scratch_in(folder: str) -> Iterator[None]:
    """Redirect `materialize` output to `folder` within the context."""
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized within the context when it exits. Intended for long-running jobs."""
    with scratch_folder(spark) as folder, scratch_in(folder):
        yield
