"""Parse JSON once per row, regardless of how many expressions and filters use the result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.variants import add_json_key_indices, truncate_long_numbers


def with_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so predicate pushdown does not recompute them."""
    record = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(record)))


def with_parsed_json(
    rows: DataFrame, json_col: str, output_col: str, number_repeated_keys: bool = False
) -> DataFrame:
    """Parse ``json_col`` into the variant column ``output_col``.

    The result is null unless the input is exactly one JSON value without duplicate keys.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    wrapped in an array with its own checksum, and is valid only if the second parsed element
    matches that checksum. The parser also rejects duplicate keys; set ``number_repeated_keys`` to
    retry such input with an index added to its keys.
    """
    checksum = F.xxhash64(json_col).cast("string")
    wrapped_json = F.concat(F.lit("["), json_col, F.lit(',"'), checksum, F.lit('"]'))
    repaired_json = truncate_long_numbers(
        add_json_key_indices(wrapped_json) if number_repeated_keys else wrapped_json
    )
    parse_attempts = map(F.try_parse_json, (wrapped_json, repaired_json))
    parsed_df = with_computed_once(rows, _sealed=F.coalesce(*parse_attempts))
    is_valid = F.try_variant_get("_sealed", "$[1]", "string") == checksum
    value = F.when(is_valid, F.try_variant_get("_sealed", "$[0]", "variant"))
    return parsed_df.withColumn(output_col, value).drop("_sealed")
