"""Materialize intermediate results to shared cluster storage so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.storage.scratch import materialize, observe_metrics

# Session config key for the broadcast threshold, compared with a table's measured size in bytes.
BROADCAST_SETTING = "spark.dockflow.broadcastBytes"
BROADCAST_BYTES = 32 << 20

# Config defaults applied while writing a step, unless already set in the session.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes of text at a time, so larger batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
# By default, Parquet buffers 100 rows before its first size check.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "compression": "none",
}


@contextmanager
def _apply_step_settings(spark: SparkSession) -> Iterator[None]:
    unset_keys = [key for key in _STEP_SETTINGS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STEP_SETTINGS[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def materialize_with_metrics(
    rows: DataFrame, wide: bool = False, **figures: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame, collecting its row count and other metrics in the same pass.

    Upstream shuffle files are not needed after the write, so Spark deletes them immediately instead
    of waiting for garbage collection. Set ``wide`` for megabyte-sized rows.
    """
    rows, observation = observe_metrics(rows, **figures)
    with _apply_step_settings(rows.sparkSession):
        return materialize(rows, _SMALL_ROW_GROUPS if wide else None), observation.get


def store(rows: DataFrame, wide: bool = False) -> DataFrame:
    """Call :func:`materialize_with_metrics` and return only the DataFrame."""
    return materialize_with_metrics(rows, wide)[0]


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join, adding a broadcast hint if its measured size allows."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + 8 * len(rows.columns)
    materialized, metrics = materialize_with_metrics(rows, bytes=F.sum(row_bytes))
    threshold = int(rows.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))
    return (
        F.broadcast(materialized)
        if (metrics["bytes"] or 0) <= threshold
        else materialized
    )
