"""Plain Parquet tables with crash-safe writes, readable by path from any Parquet reader."""

from collections.abc import Collection, Mapping, Sequence
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockflow.storage.outputs import OutputFolder, read_commit_metadata
from dockflow.storage.scratch import observe_metrics


def _read_files(
    spark: SparkSession, path: str, metadata: dict, files: Sequence[str]
) -> DataFrame:
    if "schema" not in metadata:
        raise FileNotFoundError(f"No table has been stored at {path}")
    schema = StructType.fromJson(metadata["schema"])
    if not files:
        return spark.createDataFrame([], schema).limit(0)
    reader = spark.read.schema(schema).option("basePath", path)
    df = reader.parquet(*(f"{path}/{name}" for name in files))
    return df.select(*(f"`{name.replace('`', '``')}`" for name in schema.names))


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by another job, using its committed schema even if it is empty."""
    metadata = read_commit_metadata(spark, path)
    return _read_files(
        spark, str(path).rstrip("/"), metadata, metadata.get("files", [])
    )


class Table(OutputFolder):
    """A table that supports full overwrites and appends."""

    # Row count of this instance's latest write.
    rows_written = 0
    # The partition column, if any.
    column: str | None = None
    # Options for the Parquet writer, if any.
    options: Mapping[str, object] | None = None

    def declare(self, schema: StructType | str) -> Self:
        """Create an empty table if it does not exist."""
        if not self.exists:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self.commit(schema=schema.jsonValue())
        return self

    def _write(
        self, df: DataFrame, notes: dict | None, keep: Collection[str] | None
    ) -> Self:
        """Write ``df``, retaining the files in ``keep``, or overwriting the table if it is None."""
        if self.exists and keep is not None:
            table_schema = StructType.fromJson(self.record["schema"]).simpleString()
            if df.schema.simpleString() != table_schema:
                raise ValueError(
                    f"{self.path} holds {table_schema}, not {df.schema.simpleString()}"
                )
        observed_df, observation = observe_metrics(df)
        with self.staging() as staged:
            writer = observed_df.write.options(**(self.options or {}))
            writer.parquet(staged.path, partitionBy=self.column)
            self.commit(staged, notes, keep or (), schema=df.schema.jsonValue())
        self.rows_written = observation.get["rows"]
        return self

    def replace(self, df: DataFrame, notes: dict | None = None) -> Self:
        """Overwrite the table with ``df``."""
        return self._write(df, notes, keep=None)

    def append(self, df: DataFrame, notes: dict | None = None) -> Self:
        """Append ``df`` and store ``notes`` in the same commit."""
        return self._write(df, notes, self.files)

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame is valid until the table is next overwritten."""
        return _read_files(self.spark, self.path, self.record, self.files)


class PartitionedTable(Table):
    """A table partitioned by a non-null column, with support for per-partition overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_column: str,
        options: Mapping | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.column = partition_column
        self.options = options

    def _files_of(self, partition_values: Sequence) -> list[str]:
        partition_dirs = {f"{self.column}={value}" for value in partition_values}
        return [
            name for name in self.files if unquote(name.split("/")[0]) in partition_dirs
        ]

    def read_partitions(self, partition_values: Sequence) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        return _read_files(
            self.spark, self.path, self.record, self._files_of(partition_values)
        )

    def replace_partitions(
        self, df: DataFrame, partition_values: Sequence, notes: dict | None = None
    ) -> Self:
        """Overwrite the given partitions from ``df``, clearing any that have no matching rows."""
        retained_files = sorted(
            set(self.files).difference(self._files_of(partition_values))
        )
        return self._write(
            df.filter(F.col(self.column).isin(*partition_values)), notes, retained_files
        )
