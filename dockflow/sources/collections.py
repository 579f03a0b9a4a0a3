"""Read any collection of JSON documents in full, without declaring a schema."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.variants import has_inexact_numbers
from dockflow.operators.parsing import with_parsed_json
from dockflow.sources.documents import DocumentDump
from dockflow.sources.tables import Source, resolve_table_source, load_table


def _read_document_texts(
    spark: SparkSession, source: Source, collection: str, column: str | None
) -> DataFrame:
    if column:
        df = load_table(spark, source, collection)
        return df.select(df[0].cast("bigint"), f"`{column}`").toDF("row_id", "text")
    connector = resolve_table_source(source, collection)
    if isinstance(connector, (str, os.PathLike)):
        connector = DocumentDump(os.fspath(connector))
    return connector.texts(spark, collection)


def read_documents(
    spark: SparkSession, source: Source, collection: str, column: str | None = None
) -> DataFrame:
    """Return each document's ``row_id``, raw ``text`` and parsed ``document`` variant.

    The collection is read from a document store, a dump, or ``<collection>.json`` in a folder. If
    ``column`` is given, the JSON is read from that column of a table whose first column holds the
    row ids. Query fields with ``variant_get(document, '$.device.tag', 'string')``.

    ``document`` is null unless the text is exactly one JSON value with no duplicate keys.
    A variant rounds numbers with an exponent or over 38 digits, so a document that contains any
    also keeps its raw text in ``exact_text``.
    """
    parsed = with_parsed_json(
        _read_document_texts(spark, source, collection, column), "text", "document"
    )
    return parsed.withColumn(
        "exact_text", F.when(has_inexact_numbers("text"), F.col("text"))
    )
