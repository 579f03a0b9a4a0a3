"""Shared scratch storage that lets intermediate results survive executor loss."""

import os
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dockflow.session import is_local
from dockflow.storage.files import TemporaryFolder

# Parquet options for frequently rewritten data, such as on every streaming micro-batch.
ZSTD_OPTIONS = {"compression": "zstd"}

_SCRATCH_SCOPE: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{os.path.realpath(tempfile.gettempdir())}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    It lasts until the application ends, or the enclosing :func:`scratch_scope` does.
    """
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark), f"dockflow-{label}")
    _SCRATCH_SCOPE.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch folders on exit. Intended for long-running applications."""
    folders: list[TemporaryFolder] = []
    token = _SCRATCH_SCOPE.set(folders)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        for folder in folders:
            folder.remove()


def observe_metrics(
    rows: DataFrame, **figures: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to compute on the next write, always including a ``rows`` count."""
    observation = Observation()
    metrics = [
        expr.alias(name) for name, expr in {"rows": F.count("*"), **figures}.items()
    ]
    return rows.observe(observation, *metrics), observation


def materialize(
    rows: DataFrame, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write rows to Parquet and read them back to truncate lineage and get accurate size stats.

    ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "step")
    rows.write.options(**(options or {})).mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, options: Mapping[str, object] | None = None, **figures: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and also return aggregate metrics computed in the same pass."""
    rows, observation = observe_metrics(rows, **figures)
    return materialize(rows, options), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions in this context. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
