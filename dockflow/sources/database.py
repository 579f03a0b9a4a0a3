"""Parallel JDBC reads of relational database tables."""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.groups import union_all
from dockflow.sources.ranges import build_range_predicates, sql_literal
from dockflow.sources.schemas import TABLES

# Executes a SQL statement in the database and returns the result rows.
Query = Callable[[str], Sequence[Sequence]]


def query_key_boundaries(
    query: Query, relation: str, key: str, num_tiles: int, where: str = "1 = 1"
) -> Counter:
    """Return the upper bounds of ``num_tiles`` equal-sized tiles, with the tile count per bound.

    Sorting runs in the database, so the boundaries ascend in its collation order. Strings
    containing a backslash are skipped because escaping rules differ between databases.
    """
    tiles = query(
        f"SELECT tile, max({key}) AS cut FROM ("
        f"SELECT {key}, ntile({num_tiles}) OVER (ORDER BY {key}) AS tile "
        f"FROM {relation} WHERE {where} AND {key} IS NOT NULL) tiles GROUP BY tile"
    )
    return Counter(
        boundary for _, boundary in sorted(tiles) if "\\" not in str(boundary)
    )


def build_partition_predicates(
    query: Query,
    relation: str,
    keys: Sequence[str],
    num_partitions: int,
    where: str = "1 = 1",
) -> Iterator[str]:
    """Yield about ``num_partitions`` predicates that split the rows into balanced partitions.

    Each row matches exactly one predicate. Rows are range-partitioned on the first of ``keys``.
    Skewed values that span several partitions, including null, are split further on the next key.
    """
    if num_partitions <= 1 or not keys:
        yield where
        return
    key, *remaining_keys = keys
    count_sql = f"SELECT count(*) AS total, count({key}) AS filled FROM {relation} WHERE {where}"
    ((total, non_null_count),) = query(count_sql)
    null_partitions = math.ceil(
        num_partitions * (total - non_null_count) / max(total, 1)
    )
    boundaries = query_key_boundaries(
        query, relation, key, max(num_partitions - null_partitions, 1), where
    )
    if boundaries and boundaries[last := next(reversed(boundaries))] == 1:
        # The final open-ended range covers this tile, which saves a connection.
        del boundaries[last]
    null_predicate, *range_predicates, tail_predicate = (
        f"{where} AND {clause}"
        for clause in build_range_predicates(key, list(boundaries))
    )
    yield from build_partition_predicates(
        query, relation, remaining_keys, null_partitions, null_predicate
    )
    for predicate, (boundary, num_tiles) in zip(range_predicates, boundaries.items()):
        if num_tiles > 1:
            yield f"{predicate} AND {key} < {sql_literal(boundary)}"
            predicate = f"{predicate} AND {key} = {sql_literal(boundary)}"
        yield from build_partition_predicates(
            query, relation, remaining_keys, num_tiles, predicate
        )
    yield tail_predicate


@dataclass(frozen=True)
class Database:
    """A relational database connector. The caller supplies the URL, credentials and JDBC jar.

    ``relations`` maps a logical table name to a database table or aliased subquery where they
    differ. Each table is read in about ``connections`` partitions on its first column: equal-width
    ranges for an integer column, or :func:`build_partition_predicates` otherwise. For a skewed
    table, ``split_by`` lists the columns to partition on. Set ``is_live`` to False to skip the
    initial materialization when reading a replica that does not change during the job.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    relations: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16
    is_live: bool = True
    split_by: Mapping[str, Sequence[str]] = field(default_factory=dict)
    # Whether the string collation may differ from code point order.
    is_collated: bool = True

    def _properties(self) -> dict[str, str]:
        overrides = {name: str(value) for name, value in self.options.items()}
        return {"fetchsize": "10000", "preferTimestampNTZ": "true", **overrides}

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(url=self.url, **self._properties())

    def relation(self, table: str) -> str:
        """Return the database relation for a logical table name."""
        return self.relations.get(table, table)

    def query(self, spark: SparkSession) -> Query:
        """Return a function that runs a query and collects its rows. Use for small results only."""
        return (
            lambda statement: self._reader(spark)
            .options(query=statement)
            .load()
            .collect()
        )

    def load_where(
        self, spark: SparkSession, table: str, predicates: Sequence[str]
    ) -> DataFrame:
        """Read the matching rows, using one JDBC connection per predicate."""
        return spark.read.jdbc(
            self.url,
            self.relation(table),
            predicates=[*predicates],
            properties=self._properties(),
        )

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        """Load a table. Downstream projections and filters are pushed down to the database."""
        relation = self.relation(table)
        keys = self.split_by.get(table)
        if not keys:
            reader = self._reader(spark).options(dbtable=relation)
            key = next(iter(TABLES.get(table) or reader.load().columns))
            bounds_sql = (
                f"SELECT min({key}) AS lowest, max({key}) AS highest FROM {relation}"
            )
            min_key, max_key = (
                self._reader(spark).options(query=bounds_sql).load().first()
            )
            if isinstance(min_key, int):
                partition_options = {
                    "partitionColumn": key,
                    "lowerBound": min_key,
                    "upperBound": max_key,
                }
                return reader.options(
                    **partition_options, numPartitions=self.connections
                ).load()
            keys = [key]
        predicates = build_partition_predicates(
            self.query(spark), relation, keys, self.connections
        )
        return self.load_where(spark, table, list(predicates))


@dataclass(frozen=True)
class RangedRelation:
    """A :class:`~dockflow.sources.ranges.RangedSource` whose predicates run in the database."""

    spark: SparkSession
    database: Database
    table: str

    def conditions(self, key: str, num_ranges: int) -> list[str]:
        """Build range predicates from database quantiles. The last is open-ended for new keys."""
        query = self.database.query(self.spark)
        relation = self.database.relation(self.table)
        return build_range_predicates(
            key, list(query_key_boundaries(query, relation, key, num_ranges))[:-1]
        )

    def fetch(self, predicates: Mapping[int, str]) -> DataFrame:
        """Read the ranges in parallel, using one JDBC connection per range."""
        load = partial(self.database.load_where, self.spark, self.table)
        return union_all(
            load([predicate]).withColumn("range_no", F.lit(range_no))
            for range_no, predicate in predicates.items()
        )
