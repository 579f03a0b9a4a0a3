"""Upserts as plain Spark jobs: merge changes into the affected partitions and rewrite them.

The result is an ordinary partitioned Parquet directory (copy-on-write), so reads need no merge.
"""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockflow.operators.groups import latest
from dockflow.operators.joins import lookup
from dockflow.storage.scratch import (
    ZSTD_OPTIONS,
    materialize_with_metrics,
    scratch_scope,
)
from dockflow.storage.tables import PartitionedTable

BUCKET = "bucket"
# Session config key for the number of hash partitions in a new table. Defaults to one per core.
BUCKETS_SETTING = "spark.dockflow.upsertBuckets"
# Large partitions are salted into groups of about this many rows. Does not affect results.
ROWS_PER_SHARE = 500_000


def _materialize_with_affected_partitions(
    changes: DataFrame,
) -> tuple[DataFrame, list[int]]:
    """Materialize the changes and return them with the partitions they affect."""
    changes, metrics = materialize_with_metrics(
        changes, ZSTD_OPTIONS, touched=F.collect_set(BUCKET)
    )
    return changes, metrics["touched"]


class UpsertTable:
    """A table that supports upserts with null-safe key matching.

    It is partitioned by a hash of ``keys`` by default. If changes are clustered, e.g. in recent
    weeks, pass an integer ``bucket`` expression to limit rewrites to those partitions. It must be
    the same for all versions of a key. Files are sorted by ``sort_by`` to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        bucket: Column | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.stored = PartitionedTable(spark, path, BUCKET, ZSTD_OPTIONS)
        self._keys, self._sort_by = list(keys), sort_by
        default_buckets = (
            spark.conf.get(BUCKETS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        )
        self._layout = {
            "buckets": self.stored.notes.get("buckets", int(default_buckets))
        }
        hash_bucket = F.pmod(F.xxhash64(*keys), F.lit(self._layout["buckets"]))
        self._bucket = (hash_bucket if bucket is None else bucket).cast("int")

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Rebalance to avoid small files and split skewed partitions, then sort for writing."""
        return rows.hint("rebalance", BUCKET).sortWithinPartitions(
            BUCKET, *self._sort_by
        )

    def _merged(
        self, before: DataFrame, changes: DataFrame, is_deletion: Column
    ) -> DataFrame:
        """Apply the changes, using a single shuffle to match keys and partition the output."""
        existing = before.withColumn("_stays", F.lit(None).cast("boolean"))
        combined = existing.unionByName(changes.withColumn("_stays", ~is_deletion))
        salt_counts = combined.groupBy(BUCKET).agg(
            F.ceil(F.count("*") / ROWS_PER_SHARE).alias("shares")
        )
        map_args = [
            F.lit(value)
            for row in salt_counts.filter("shares > 1").collect()
            for value in row
        ]
        num_salts = F.try_element_at(
            F.create_map(*map_args).cast("map<int, int>"), F.col(BUCKET)
        )
        key_window = Window.partitionBy(BUCKET, "_share", *self._keys)
        return (
            combined.withColumn("_share", F.pmod(F.hash(*self._keys), num_salts))
            .repartition(BUCKET, "_share")
            .withColumn(
                "_stays", F.coalesce("_stays", F.count("_stays").over(key_window) == 0)
            )
            .filter("_stays")
            .drop("_stays", "_share")
            .sortWithinPartitions(BUCKET, *self._sort_by)
        )

    def _newer(
        self, changes: DataFrame, touched: list[int], newest_by: str
    ) -> DataFrame:
        """Return the latest change per key, unless the stored row is at least as new.

        Only the key and version columns are read from the table.
        """
        # Wrap the version in a struct so that null sorts lowest instead of being ignored.
        version = F.struct(newest_by)
        stored_versions = self.stored.read_partitions(touched).groupBy(*self._keys)
        stored_versions = stored_versions.agg(F.max(version).alias("_stored"))
        latest_changes = latest(changes, [*self._keys, BUCKET], version)
        joined = lookup(latest_changes, stored_versions, self._keys, match_nulls=True)
        return joined.filter(F.isnull("_stored") | (version > F.col("_stored"))).drop(
            "_stored"
        )

    def declare(self, schema: StructType) -> Self:
        """Create an empty table if it does not exist."""
        self.stored.declare(StructType(list(schema)).add(BUCKET, "integer"))
        return self

    def replace(self, rows: DataFrame) -> Self:
        """Overwrite the table with ``rows``."""
        self.stored.replace(
            self._laid_out(rows.withColumn(BUCKET, self._bucket)), self._layout
        )
        return self

    def read(self) -> DataFrame:
        """Return the current snapshot, which is valid until the next upsert."""
        return self.stored.read().drop(BUCKET)

    def upsert(
        self,
        changes: DataFrame,
        notes: dict | None = None,
        *,
        newest_by: str | None = None,
        delete_when: Column | bool = False,
    ) -> Self:
        """Upsert ``changes``, replacing any stored rows with matching keys.

        If ``newest_by`` names a version column, only the highest version per key is applied (nulls
        sort lowest), and only if it exceeds the stored version. Replayed and stale records
        therefore cause no rewrites. Changes matching ``delete_when`` delete the stored rows and
        insert nothing. Deletes leave no tombstone, so any later batch can reinsert the key.
        """
        notes = {**self._layout, **(notes or {})}
        with scratch_scope():
            changes, touched = _materialize_with_affected_partitions(
                changes.withColumn(BUCKET, self._bucket)
            )
            self.stored.declare(changes.schema)
            if newest_by and touched:
                changes, touched = _materialize_with_affected_partitions(
                    self._newer(changes, touched, newest_by)
                )
            if not touched:
                self.stored.commit(notes=notes, keep=self.stored.files)
                return self
            before = self.stored.read_partitions(touched)
            merged = self._merged(before, changes, F.lit(delete_when).eqNullSafe(True))
            self.stored.replace_partitions(merged, touched, notes)
        return self
