"""Connectors that read the receiving tables from document store collections."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.times import (
    TIMESTAMP_FORMAT_OPTIONS,
    from_epoch_micros,
    parse_time,
)
from dockflow.operators.ordered import with_running_aggregates
from dockflow.sources.schemas import COLLECTIONS, ID_COLUMNS, TABLES, to_ddl
from dockflow.storage.scratch import materialize

# Column that preserves the original document ID in a renumbered table.
OBJECT_ID = "object_id"


def _fields(table: str, order_field: str) -> dict[str, str]:
    """Map each table column to its source document field."""
    _, fields = COLLECTIONS[table]
    return dict(zip(TABLES[table], (order_field, *fields[1:])))


def replace_id_with_rank(df: DataFrame) -> DataFrame:
    """Replace the first column, a non-integer ID that sorts in arrival order, with its rank."""
    key, *other_columns = df.columns
    ranked_df = with_running_aggregates(
        materialize(df), [], [key], sums={"rank": F.lit(1)}
    )
    return ranked_df.select(
        F.col("rank").alias(key), *other_columns, F.col(key).alias(OBJECT_ID)
    )


def _unwrap_extended_json(text: Column, wrapper: str) -> Column:
    """Unwrap extended JSON such as ``{"$oid": "5f"}``, leaving other strings unchanged."""
    # The possessive quantifier consumes non-terminating characters without a check after each one.
    pattern = rf'\A\{{\s*"\${wrapper}"\s*:\s*"?([#-z]*+.*?)"?\s*\}}\z'
    return F.when(
        text.startswith("{"), F.regexp_replace(text, pattern, "$1")
    ).otherwise(text)


def _with_unwrapped_times(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add unwrapped timestamp values as helper columns, so each is extracted only once."""
    date_columns = {
        f"_{name}_date": _unwrap_extended_json(F.col(name), "date") for name in columns
    }
    number_columns = {
        f"_{name}_number": _unwrap_extended_json(F.col(f"_{name}_date"), "numberLong")
        for name in columns
    }
    return raw_df.withColumns(date_columns).withColumns(number_columns)


def _unwrap_integers(text: Column) -> Column:
    return F.regexp_replace(
        text, r'\{\s*"\$number(?:Int|Long)"\s*:\s*"(-?\d+)"\s*\}', "$1"
    )


class _DocumentSource(ABC):
    """Base class for document dumps and live document stores."""

    renumber: bool

    @abstractmethod
    def unnumbered(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table's collection with its original IDs and nested values as JSON strings."""

    @abstractmethod
    def texts(self, spark: SparkSession, collection: str) -> DataFrame:
        """Read any collection as JSON ``text``, with a 1-based ``row_id`` in arrival order."""

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        """Load a table's collection, replacing IDs with arrival ranks if ``renumber`` is set."""
        df = self.unnumbered(spark, table)
        return replace_id_with_rank(df) if self.renumber else df


def _assign_row_ids(df: DataFrame) -> DataFrame:
    """Assign sequential row IDs, ordered by the columns that precede ``text``."""
    ranked_df = with_running_aggregates(
        df, [], df.columns[:-1], sums={"rank": F.lit(1)}, store=True
    )
    return ranked_df.select((F.col("rank") + 1).alias("row_id"), "text")


@dataclass(frozen=True)
class DocumentDump(_DocumentSource):
    """A folder with a JSON Lines file or folder named ``<collection>.json`` per collection.

    Documents may be plain JSON, or relaxed or canonical extended JSON. ``order_field`` holds the
    arrival sequence number; with ``renumber`` it only needs to sort in arrival order, as object IDs
    do. ``collections`` overrides a table's default collection name. ``text_ids`` keeps IDs as
    strings. Plain timestamp strings are parsed as ISO 8601 unless ``time_format`` is set. A
    malformed document fails the job; use ``scan_export_ingest`` for untrusted scan dumps.
    """

    path: str
    order_field: str = "_id"
    renumber: bool = False
    collections: Mapping[str, str] = field(default_factory=dict)
    text_ids: bool = False
    time_format: str | None = None
    # Materializing once is cheaper than reparsing the JSON on every pass.
    is_live: bool = True

    def _time(self, name: str) -> Column:
        text = F.col(name)
        date = F.col(f"_{name}_date")
        number = F.col(f"_{name}_number")
        is_wrapped = text.startswith("{")
        # Failed casts throw costly exceptions, so skip ISO timestamps, detected by their colon.
        millis = F.when(is_wrapped & ~number.contains(":"), number.try_cast("bigint"))
        parsed = parse_time(date)
        if self.time_format is not None:
            parsed = F.when(is_wrapped, parsed).otherwise(
                parse_time(text, self.time_format)
            )
        return F.coalesce(from_epoch_micros(millis * 1000), parsed)

    def _value(self, name: str, dtype: str, is_order: bool) -> Column:
        text = F.col(name)
        if dtype == "timestamp_ntz":
            return self._time(name)
        if dtype == "string":
            return _unwrap_integers(text) if name == "supp" else text
        keep_as_string = (
            self.renumber if is_order else self.text_ids and name in ID_COLUMNS
        )
        value = _unwrap_extended_json(text, "(?:oid|numberInt|numberLong)")
        return value if keep_as_string else value.cast(dtype)

    def texts(self, spark: SparkSession, collection: str) -> DataFrame:
        lines_df = spark.read.text(f"{self.path}/{collection}.json").select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("line"),
            F.col("value").alias("text"),
        )
        return _assign_row_ids(lines_df.toDF("file", "split", "line", "text"))

    def unnumbered(self, spark: SparkSession, table: str) -> DataFrame:
        fields = _fields(table, self.order_field)
        path = f"{self.path}/{self.collections.get(table, COLLECTIONS[table][0])}.json"
        schema = to_ddl(dict.fromkeys(fields.values(), "string"))
        raw_df = spark.read.json(path, schema, mode="FAILFAST").toDF(*fields)
        timestamp_columns = [
            name for name, dtype in TABLES[table].items() if dtype == "timestamp_ntz"
        ]
        return _with_unwrapped_times(raw_df, timestamp_columns).select(
            *(
                self._value(name, dtype, is_order=index == 0).alias(name)
                for index, (name, dtype) in enumerate(TABLES[table].items())
            )
        )


@dataclass(frozen=True)
class DocumentStore(_DocumentSource):
    """A live document store, read through the Spark connector named by ``format``.

    ``options`` are passed to the connector, with the collection name under ``collection_option``.
    See :class:`DocumentDump` for ``order_field``, ``renumber`` and ``collections``.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    collection_option: str = "collection"
    order_field: str = "_id"
    renumber: bool = False
    collections: Mapping[str, str] = field(default_factory=dict)
    is_live: bool = True

    def _collection(self, spark: SparkSession, collection: str) -> DataFrame:
        options = {**self.options, self.collection_option: collection}
        return spark.read.format(self.format).options(**options).load()

    def texts(self, spark: SparkSession, collection: str) -> DataFrame:
        documents_df = self._collection(spark, collection)
        if not documents_df.columns:
            return spark.createDataFrame([], "row_id bigint, text string")
        text = F.to_json(F.struct("*"), TIMESTAMP_FORMAT_OPTIONS)
        return _assign_row_ids(
            documents_df.select(self.order_field, text).toDF("arrival", "text")
        )

    def unnumbered(self, spark: SparkSession, table: str) -> DataFrame:
        documents_df = self._collection(
            spark, self.collections.get(table, COLLECTIONS[table][0])
        )
        if not documents_df.columns:
            return spark.createDataFrame([], to_ddl(TABLES[table]))
        nested_fields = {
            name
            for name, dtype in documents_df.dtypes
            if dtype.startswith(("array", "struct", "map", "variant"))
        }
        return documents_df.select(
            *(
                (F.to_json(name) if name in nested_fields else F.col(name)).alias(
                    column
                )
                for column, name in _fields(table, self.order_field).items()
            )
        )
