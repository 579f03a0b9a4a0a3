"""Flatten JSON documents of unknown schema and depth into one row per path and value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.variants import (
    json_type,
    parse_exact_integer,
    quote_json_numbers,
)
from dockflow.operators.groups import union_all
from dockflow.storage.scratch import materialize_with_metrics

# Nesting levels expanded in the first pass and in each later pass. Neither affects the result.
INITIAL_DEPTH = 4
DEPTH_PER_PASS = 32


def _node(path: Column, value: Column) -> Column:
    return F.struct(
        path.alias("path"), value.alias("value"), json_type(value).alias("kind")
    )


def _array_elements() -> Column:
    return F.variant_get("value", "$", "array<variant>")


def _fields() -> Column:
    return F.map_entries(F.variant_get("value", "$", "map<string, variant>"))


def _child_nodes() -> Column:
    """Return a node's direct children, or null if it is not an array or an object."""

    def child_path(segment: Column) -> Column:
        return F.concat("path", F.lit("/"), segment)

    def escape_key(key: Column) -> Column:
        return F.replace(
            F.replace(key, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
        )

    elements = F.transform(
        _array_elements(),
        lambda value, idx: _node(child_path(idx.cast("string")), value),
    )
    fields = F.transform(
        _fields(), lambda field: _node(child_path(escape_key(field.key)), field.value)
    )
    return F.when(F.col("kind") == "array", elements).when(
        F.col("kind") == "object", fields
    )


def _descend_levels(nodes_df: DataFrame, depth: int) -> DataFrame:
    """Return the descendants exactly ``depth`` levels below the given nodes."""
    passthrough_cols = nodes_df.drop("path", "value", "kind").columns
    children = F.inline(_child_nodes())
    for _ in range(depth):
        nodes_df = nodes_df.select(*passthrough_cols, children)
    return nodes_df


def _flatten_levels(nodes_df: DataFrame, depth: int) -> DataFrame:
    """Return the nodes and ``depth - 1`` levels of descendants, in one scan without a shuffle."""
    passthrough_cols = nodes_df.drop("path", "value", "kind").columns
    current_node = F.struct("path", "value", "kind")
    children = F.coalesce(F.when(F.col("place") > 0, _child_nodes()), F.array())
    exploded = F.posexplode(F.concat(F.array(current_node), children)).alias(
        "place", "node"
    )
    nodes_df = nodes_df.withColumn("place", F.lit(1))
    for _ in range(depth - 1):
        nodes_df = nodes_df.select(*passthrough_cols, exploded).select(
            *passthrough_cols, "place", "node.*"
        )
    return nodes_df


def flatten_nested_values(documents_df: DataFrame) -> DataFrame:
    """Return one row per value in the ``document`` variant, including containers and the root.

    Other columns are passed through. Each row has the value's JSON Pointer as ``path``, its
    ``kind`` and, where applicable, ``text_value``, ``number_value``, ``whole_value`` and its number
    of ``members``. If ``exact_text`` is set, numbers are read from it to preserve their digits.
    """
    passthrough_cols = documents_df.drop("document", "exact_text").columns
    # Encode numbers as strings prefixed with the document's hash, which no real string starts with.
    number_prefix = F.md5("exact_text")
    root = F.coalesce(
        F.try_parse_json(quote_json_numbers("exact_text", number_prefix)), "document"
    )
    nodes_df = documents_df.select(
        *passthrough_cols, number_prefix.alias("mark"), root.alias("root")
    )
    nodes_df = nodes_df.select(
        *passthrough_cols, "mark", F.inline(F.array(_node(F.lit(""), F.col("root"))))
    )
    flattened_dfs = []
    depth = INITIAL_DEPTH
    remaining = True
    while remaining:
        flattened_dfs.append(_flatten_levels(nodes_df, depth))
        nodes_df, metrics = materialize_with_metrics(_descend_levels(nodes_df, depth))
        depth, remaining = DEPTH_PER_PASS, metrics["rows"]

    kind, text = F.col("kind"), F.col("text")
    is_quoted_number = ((kind == "string") & text.startswith(F.col("mark"))).eqNullSafe(
        True
    )
    number = F.when(is_quoted_number, F.substr(text, F.length("mark") + 1)).when(
        kind == "number", text
    )
    size = F.when(kind == "array", F.size(_array_elements())).when(
        kind == "object", F.size(_fields())
    )
    return (
        union_all(flattened_dfs)
        .withColumn(
            "text", F.when(~kind.isin("array", "object"), F.col("value").cast("string"))
        )
        .withColumns(
            {
                "number": number,
                "kind": F.when(is_quoted_number, "number").otherwise(kind),
            }
        )
        .select(
            *passthrough_cols,
            "path",
            kind,
            F.when(kind.isin("string", "boolean"), text).alias("text_value"),
            F.col("number").cast("double").alias("number_value"),
            parse_exact_integer("number").alias("whole_value"),
            size.cast("bigint").alias("members"),
        )
    )
