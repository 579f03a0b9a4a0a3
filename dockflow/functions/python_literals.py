"""Parsers for numbers, timestamps and lists serialized by pandas. Malformed cells fail the job.

Integer columns with missing values are written as floats (``7.0``), and lists as their ``repr``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockflow.functions import ColumnOrName, as_column

_INTEGER = r"-?\d++(?:\.0*+)?+"
_FLOAT = r"-?(?:\d++(?:\.\d*+)?+(?:[eE][+-]?\d++)?+|inf)"
_TIME = r"\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d++)?)?"
_NULL_LITERALS = ("None", "nan")
_CODE_POINT = r"x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4}"
_ESCAPE = rf"""\\(?:[\\'"abfnrtv]|{_CODE_POINT})"""
_STRING = rf"""'(?:[^'\\]++|{_ESCAPE})*+'|"(?:[^"\\]++|{_ESCAPE})*+\""""
# Escape sequence letters and their corresponding control characters.
_LETTERS, _CONTROLS = "abfnrtv", "\a\b\f\n\r\t\v"


def _validate_literal(
    cell: ColumnOrName, pattern: str, expected: str, parsed: Column
) -> Column:
    cell = as_column(cell)
    error = F.raise_error(
        F.concat(F.lit(f"The cell is not {expected}: "), F.left(cell, F.lit(200)))
    )
    validated = F.when(cell.rlike(rf"\A(?:{pattern})\z"), parsed)
    return F.when(cell.isNotNull(), F.coalesce(validated, error))


def integer_cell(cell: ColumnOrName) -> Column:
    """Parse a value such as ``7`` or ``7.0`` as a 64-bit integer without losing precision."""
    digits = F.substring_index(cell, ".", 1)
    return _validate_literal(cell, _INTEGER, "an integer", digits.try_cast("bigint"))


def float_cell(cell: ColumnOrName) -> Column:
    """Parse a number in decimal or scientific notation as a double."""
    return _validate_literal(
        cell, _FLOAT, "a number", as_column(cell).try_cast("double")
    )


def time_cell(cell: ColumnOrName) -> Column:
    """Parse a date or timestamp without a time zone, truncating to microseconds."""
    return _validate_literal(
        cell, _TIME, "a time", F.left(cell, F.lit(26)).try_cast("timestamp_ntz")
    )


def _unescape_token(token: Column) -> Column:
    escape = F.substr(token, F.lit(2))
    # Prepend a BOM to set the byte order and stop the decoder from stripping an actual U+FEFF.
    code_point = F.unhex(
        F.concat(F.lit("0000FEFF"), F.lpad(F.substr(escape, F.lit(2)), 8, "0"))
    )
    return (
        F.when(~token.startswith("\\"), token)
        .when(F.length(token) > 2, F.decode(code_point, "UTF-32"))
        .otherwise(F.translate(escape, _LETTERS, _CONTROLS))
    )


def _text(quoted: Column) -> Column:
    body = F.substr(quoted, F.lit(2), F.length(quoted) - 2)
    tokens = F.regexp_extract_all(body, F.lit(rf"{_ESCAPE}|[^\\]++"), 0)
    decoded = F.array_join(F.transform(tokens, _unescape_token), "")
    return F.when(quoted.contains("\\"), decoded).otherwise(body)


def _parse_list_literal(
    cell: ColumnOrName, pattern: str, expected: str, parse: Callable
) -> Column:
    item_pattern = f"(?:{'|'.join([pattern, *_NULL_LITERALS])})"
    items = F.regexp_extract_all(cell, F.lit(item_pattern), 0)
    values = F.transform(
        items, lambda item: F.when(~item.isin(*_NULL_LITERALS), parse(item))
    )
    return _validate_literal(
        cell,
        rf"\[(?:{item_pattern}(?:, *+{item_pattern})*+)?\]",
        f"a list of {expected}",
        values,
    )


def text_list_cell(cell: ColumnOrName) -> Column:
    """Parse ``['a', "d'b", None]`` as a string array. Unquoted ``None`` and ``nan`` become null."""
    return _parse_list_literal(cell, _STRING, "texts", _text)


def integer_list_cell(cell: ColumnOrName) -> Column:
    """Parse a list such as ``[7, 8.0, None]`` as an array of 64-bit integers."""
    return _parse_list_literal(cell, _INTEGER, "integers", integer_cell)
