"""A common interface for reading input tables from any source."""

import os
from collections.abc import Callable, Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.times import from_epoch_micros, parse_time
from dockflow.session import map_concurrently
from dockflow.sources.documents import replace_id_with_rank
from dockflow.sources.schemas import ID_COLUMNS, TABLES
from dockflow.storage.scratch import materialize


class Connector(Protocol):
    """A source system that loads input tables by name.

    Jobs read a table several times. ``is_live`` marks a connector whose tables may change between
    reads or are expensive to read, so each is materialized once in shared storage.
    """

    is_live: bool

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        """Load a table with at least its declared columns."""


# A folder of ``<table>.parquet``, a connector, or a mapping of table name to source or DataFrame.
Source = str | os.PathLike | Connector | Mapping[str, "Source | DataFrame"]


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


def resolve_table_source(source: Source | DataFrame, table: str) -> Source | DataFrame:
    """Return the folder, connector or DataFrame configured for a table."""
    while isinstance(source, Mapping):
        try:
            source = source[table]
        except KeyError:
            raise LookupError(f"No source was given for the table {table}") from None
    return source


def is_live(source: Source, table: str) -> bool:
    """Return whether the table's :class:`Connector` requires it to be materialized on read."""
    return getattr(resolve_table_source(source, table), "is_live", False) is True


def load_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Load any table with all its source columns, without applying a schema."""
    connector = resolve_table_source(source, table)
    if isinstance(connector, (str, os.PathLike)):
        return spark.read.parquet(f"{os.fspath(connector).rstrip('/')}/{table}.parquet")
    return (
        connector if isinstance(connector, DataFrame) else connector.load(spark, table)
    )


def resolve_table_path(source: Source, table: str) -> str:
    """Return the path configured for a table, for jobs that choose the file format themselves."""
    return os.fspath(resolve_table_source(source, table))


def _cast_column(name: str, source_type: str, target_type: str | None) -> Column:
    if target_type in (source_type, None) or (
        source_type == "string" and name in ID_COLUMNS
    ):
        return F.col(name)
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        return from_epoch_micros(F.unix_micros(name)).alias(name)
    if (source_type, target_type) == ("string", "timestamp_ntz"):
        return parse_time(name).alias(name)
    return F.col(name).cast(target_type).alias(name)


def _apply_schema(
    df: DataFrame, table: str, columns: Mapping[str, str | None]
) -> DataFrame:
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    missing = [name for name in columns if name.lower() not in source_types]
    if missing:
        raise MissingColumnsError(f"Table {table} lacks {', '.join(missing)}")
    return df.select(
        *(
            _cast_column(name, source_types[name.lower()], columns[name])
            for name in columns
        )
    )


def read_table(
    spark: SparkSession,
    source: Source,
    table: str,
    columns: Mapping[str, str | None] | None = None,
    narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read a table and cast it to its declared schema, raising if a column is missing.

    String IDs are not cast. ``columns`` overrides the schema; a type of None accepts any type.
    ``narrow`` filters rows before a live table is materialized, allowing predicate pushdown.
    """
    columns = columns or TABLES[table]
    connector = resolve_table_source(source, table)
    if getattr(connector, "renumber", False) is True:
        raw_id_schema = {**columns, next(iter(columns)): None}
        df = narrow(
            _apply_schema(connector.unnumbered(spark, table), table, raw_id_schema)
        )
        df = _apply_schema(replace_id_with_rank(df), table, columns)
    else:
        df = narrow(_apply_schema(load_table(spark, connector, table), table, columns))
    return materialize(df) if is_live(source, table) else df


def read_tables(spark: SparkSession, source: Source, *tables: str) -> list[DataFrame]:
    """Read several tables from one source concurrently, validating all before returning."""
    return map_concurrently(
        spark, lambda table: read_table(spark, source, table), tables
    )


def read_scans(spark: SparkSession, source: Source) -> DataFrame:
    """Read the scan table, the main input of most jobs."""
    return read_table(spark, source, "load_verification")


def read_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Read booked deliveries, renaming ``id`` to ``entrega_id`` to match the link tables."""
    return read_table(spark, source, "entrega").withColumnRenamed("id", "entrega_id")
