"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starcensus.sources.files import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temporary_scratch_dir: ContextVar[str | None] = ContextVar(
    "temporary_scratch", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint directory."""
    scratch_dir = _temporary_scratch_dir.get() or _get_checkpoint_dir(spark)
    return f"{scratch_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once, write it to shared storage, and read it back in ``spark``.

    This truncates the lineage and survives executor loss. Unlike a cached plan, the result also
    has accurate size statistics for join planning and supports column pruning on read.
    """
    spark = spark or df.sparkSession
    return _write_and_reload(df, spark, scratch_path(spark, "table"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = scratch_path(spark, "table")
    with temporary_scratch(spark):
        return _write_and_reload(compute(), spark, path)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. They must not be read afterwards."""
    with Folder(spark, _get_checkpoint_dir(spark)).temporary_subfolder() as path:
        token = _temporary_scratch_dir.set(path)
        try:
            yield
        finally:
            _temporary_scratch_dir.reset(token)


def _write_and_reload(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starcensus-"))
    return sc.getCheckpointDir()
