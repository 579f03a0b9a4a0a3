"""Strict JSON value extraction that avoids the type coercion of lenient parsers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockflow.functions import ColumnOrName, as_column

# Matches a JSON string, including an unterminated one at the end of truncated input.
_STRING = r'"(?:[^"\\]++|\\.)*+"?'
# Regex replacement template for the opening quote and prefix of an indexed key.
_KEY_INDEX_FORMAT = r'"%010d\\u001f'


def json_field(document: ColumnOrName, name: str) -> Column:
    """Extract a top-level field as a variant: SQL null if missing, JSON null if explicitly null."""
    return F.try_variant_get(document, f"$.{name}", "variant")


def add_json_key_indices(text: ColumnOrName) -> Column:
    """Make every JSON key unique by prefixing it with its token index and a control character."""

    def prefix_key(token: Column, index: Column) -> Column:
        return F.regexp_replace(
            token, F.lit(r'(?s)\A"(?=.*:\z)'), F.format_string(_KEY_INDEX_FORMAT, index)
        )

    tokens = F.regexp_extract_all(text, F.lit(rf'{_STRING}(?:\s*+:)?|[^"]++'), 0)
    return F.array_join(F.transform(tokens, prefix_key), "")


def last_json_field(document: ColumnOrName, name: str) -> Column:
    """Like :func:`json_field`, but also match keys indexed by :func:`add_json_key_indices`.

    For duplicate keys, return the value of the last occurrence.
    """
    fields = F.try_variant_get(document, "$", "map<string, variant>")
    keys = F.filter(F.map_keys(fields), lambda key: key.endswith(f"\x1f{name}"))
    return F.coalesce(
        json_field(document, name), F.try_element_at(fields, F.array_max(keys))
    )


def truncate_long_numbers(text: ColumnOrName) -> Column:
    """Truncate long JSON numbers so the parser accepts them; they stay too long for an integer."""
    return F.regexp_replace(text, rf"({_STRING})|(\d{{300}})\d++", "$1$2")


def has_inexact_numbers(text: ColumnOrName) -> Column:
    """Return whether the JSON text contains a number that a variant can only store as a float."""
    return F.regexp_replace(text, _STRING, "").rlike(r"\d[eE]|[\d.]{39}")


def quote_json_numbers(text: ColumnOrName, prefix: Column) -> Column:
    """Replace each JSON number with a string of the alphanumeric ``prefix`` and its literal."""
    next_number = rf'\G((?:{_STRING}|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
    return F.regexp_replace(
        text, F.lit(next_number), F.concat(F.lit('$1"'), prefix, F.lit('$2"'))
    )


def parse_exact_integer(literal: ColumnOrName) -> Column:
    """Parse a JSON number such as ``1.20e2`` exactly; null unless an integer of up to 38 digits."""
    pattern = r"\A(-?)(\d+)\.?(\d*)(?:[eE]([+-]?\d+))?\z"
    sign, int_part, fraction, exponent = (
        F.regexp_extract(literal, pattern, n) for n in range(1, 5)
    )
    zero = F.lit("0")
    digits = F.ltrim(F.concat(int_part, fraction), zero)
    power = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    length = F.length(digits) - F.length(fraction) + power
    is_integer = length.between(F.length(F.rtrim(digits, zero)), 38)
    padded = F.concat(sign, F.rpad(digits, length.cast("int"), zero))
    literal = as_column(literal)
    exact = F.when(literal.rlike(r"\A-?\d{1,38}\z"), literal).when(digits == "", zero)
    return exact.when(is_integer, padded).cast("decimal(38,0)")


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type: null, boolean, number, string, array or object; SQL null if missing."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema == "VOID", "null")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "STRING", "string")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.isNotNull(), "number")
    )


def json_is_not_null(value: ColumnOrName) -> Column:
    """Return whether the value is neither missing nor a JSON null."""
    return F.isnotnull(value) & ~F.is_variant_null(value)


def json_integer(value: ColumnOrName) -> Column:
    """Extract a JSON integer that fits in 64 bits; null otherwise, even for ``"12"`` or ``7.0``."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint")
    )


def json_string(value: ColumnOrName) -> Column:
    """Extract a JSON string, returning null for any other type."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )
