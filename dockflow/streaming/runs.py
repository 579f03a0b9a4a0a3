"""Streaming job execution: input streams, checkpoints and exactly-once sinks."""

import math
import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from dockflow.functions import ColumnOrName
from dockflow.functions.times import MICROS_PER_DAY, epoch_micros
from dockflow.session import is_local
from dockflow.sources.schemas import ID_COLUMNS, TABLES, to_ddl
from dockflow.sources.tables import Source, resolve_table_source, read_table
from dockflow.storage.files import Folder
from dockflow.storage.outputs import OutputFolder
from dockflow.storage.scratch import materialize, scratch_scope, create_scratch_folder
from dockflow.storage.upserts import UpsertTable

REPLAY_BATCHES = 3
# State grows without bound, so keep it off-heap unless the session is configured otherwise.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SOURCE_CHANGED_MESSAGE = (
    "Rows already streamed from {} have changed or left the source. A stream can only take new "
    "rows, so start it on a new target."
)


def week_index(timestamp: ColumnOrName) -> Column:
    """Return weeks since the epoch. Partitioning by this limits rewrites to the affected weeks."""
    return F.floor(epoch_micros(timestamp) / (7 * MICROS_PER_DAY))


def _read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    # By default Spark skips files over a week older than the newest one, such as restored files.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="100000d"
    )
    return reader.schema(schema).parquet(path)


def _append_missing_rows(df: DataFrame, path: str) -> int:
    """Append rows missing from ``path`` and return the number of files added. Safe to retry."""
    folder = Folder(df.sparkSession, path)

    def count_files() -> int:
        return sum(name.endswith(".parquet") for name in folder.names())

    if initial_file_count := count_files():
        existing = df.sparkSession.read.schema(df.schema).parquet(path)
        if not existing.exceptAll(df).isEmpty():
            raise ValueError(_SOURCE_CHANGED_MESSAGE.format(path))
        df = materialize(df.exceptAll(existing))
    row_count = df.count()
    if row_count or not initial_file_count:
        writer = df.write.option(
            "maxRecordsPerFile", math.ceil(row_count / REPLAY_BATCHES)
        )
        writer.mode("append").parquet(path)
    return count_files() - initial_file_count


@dataclass(frozen=True)
class Landing:
    """A source folder whose ``<table>.parquet`` subfolders continuously receive new files.

    By default, a job processes all new files and stops. With a trigger ``interval`` such as
    '1 minute', it keeps polling for more.
    """

    path: str
    files_per_batch: int = 1000
    interval: str | None = None
    is_live: bool = False

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""
        return read_table(spark, self.path, table)

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        """Stream existing and new files. All must have the same column types as the first."""
        path = f"{self.path}/{table}.parquet"
        has_files = any(name[0] not in "_." for name in Folder(spark, path).names())
        schema = spark.read.parquet(path).schema if has_files else to_ddl(TABLES[table])
        file_stream = _read_file_stream(spark, path, schema, self.files_per_batch)
        return read_table(spark, {table: file_stream}, table)


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    defaults = dict(STATE_STORE_CONFIG)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamRun:
    """A resumable run of a streaming job, with tables and checkpoints stored under ``target``.

    A :class:`Landing` is streamed directly, as is a stored multi-file table, which may gain
    files between runs. For any other source, each run stages the rows added since the previous
    run and replays them in several micro-batches.
    """

    def __init__(self, spark: SparkSession, source: Source, target: str | None) -> None:
        self.spark = spark
        self.source = source
        self.target = target or create_scratch_folder(spark, "stream")
        self._queries: list[StreamingQuery] = []

    def _follow(
        self, folder: str, table: str, files: list[str], manifest: OutputFolder
    ) -> DataFrame:
        """Stream a table in place. Fail if it was rewritten, as all rows would be reprocessed."""
        root = Folder(self.spark, folder).uri
        previous_files = manifest.notes.get("files", [])
        if manifest.notes.get("root", root) != root or not set(previous_files) <= set(
            files
        ):
            raise ValueError(
                _SOURCE_CHANGED_MESSAGE.format(f"{folder}/{table}.parquet")
            )
        manifest.commit(notes={"root": root, "files": files})
        files_per_batch = math.ceil((len(files) - len(previous_files)) / REPLAY_BATCHES)
        return Landing(folder, files_per_batch or 1).stream(self.spark, table)

    def stream(self, table: str) -> DataFrame:
        """Read an input table as a stream with its declared schema."""
        if isinstance(self.source, Landing):
            return self.source.stream(self.spark, table)
        folder = resolve_table_source(self.source, table)
        replay_path = f"{self.target}/_replay/{table}"
        if (
            isinstance(folder, (str, os.PathLike))
            and not Folder(self.spark, replay_path).names()
        ):
            files = Folder(self.spark, f"{folder}/{table}.parquet").data_files()
            manifest = OutputFolder(self.spark, f"{self.target}/_followed/{table}")
            if manifest.exists or len(files) > 1:
                return self._follow(os.fspath(folder), table, files, manifest)
        df = read_table(self.spark, self.source, table)
        files_per_batch = math.ceil(
            _append_missing_rows(df, replay_path) / REPLAY_BATCHES
        )
        return _read_file_stream(
            self.spark, replay_path, df.schema, files_per_batch or 1
        )

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        interval = self.source.interval if isinstance(self.source, Landing) else None
        writer = writer.option(
            "checkpointLocation", f"{self.target}/{name}/_progress"
        ).trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        with _apply_stream_defaults(self.spark):
            self._queries.append(writer.start())

    def append(self, name: str, df: DataFrame) -> Callable[[], DataFrame]:
        """Start an exactly-once append to the table ``name`` and return a function to read it."""
        path = f"{self.target}/{name}"
        self._start(df.writeStream.format("parquet").option("path", path), name)
        return lambda: self.spark.read.schema(df.schema).parquet(path)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        bucket: Column | None = None,
    ) -> Callable[[], DataFrame]:
        """Start upserting a streaming aggregate's updates; return a function to read the table."""
        return self.merge(
            name,
            df,
            lambda _, batch: batch,
            schema=df.schema.toDDL(),
            keys=keys,
            bucket=bucket,
        )

    def merge(
        self,
        name: str,
        df: DataFrame,
        compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
        *,
        schema: str,
        delete_when: Column | bool = False,
        **layout: object,
    ) -> Callable[[], DataFrame]:
        """Start upserting ``compute_changes(stored, batch)``, using the target table as the state.

        ``layout`` is passed to :class:`UpsertTable`. ID columns in ``schema`` take their types from
        the input stream.
        """
        id_fields = {
            field.name: field for field in df.schema if field.name in ID_COLUMNS
        }
        table = UpsertTable(self.spark, f"{self.target}/{name}", **layout)
        table.declare(
            StructType([id_fields.get(f.name, f) for f in StructType.fromDDL(schema)])
        )

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id <= table.stored.notes.get("batch_id", -1):
                # Already committed, but the batch must still be consumed to update the state store.
                batch.write.format("noop").mode("append").save()
                return
            with scratch_scope():
                changes = compute_changes(table.read(), batch)
                table.upsert(changes, {"batch_id": batch_id}, delete_when=delete_when)

        self._start(
            df.writeStream.foreachBatch(upsert_batch).outputMode("update"), name
        )
        return table.read

    def finish(self, read_result: Callable[[], DataFrame]) -> DataFrame:
        """Wait for all queries, then return ``read_result()``. If one fails, stop the others."""
        try:
            while not all([query.awaitTermination(1) for query in self._queries]):
                continue
        finally:
            for query in self._queries:
                query.stop()
        return read_result()
