"""Expressions for formatting and normalizing text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from dockflow.functions import ColumnOrName, as_column

# Delimiter and null replacement used when joining an array into a string.
SEPARATOR = ", "
NULL_PLACEHOLDER = "None"


def is_non_empty(text: ColumnOrName) -> Column:
    """Return whether the text is neither null nor empty."""
    return as_column(text).isNotNull() & (as_column(text) != "")


def listing(values: ColumnOrName) -> Column:
    """Join an array into a string, using a placeholder for nulls so parallel lists stay aligned."""
    return F.array_join(
        as_column(values).cast("array<string>"), SEPARATOR, NULL_PLACEHOLDER
    )


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text and trim leading and trailing ASCII spaces."""
    return F.lower(F.trim(text))


def canonical_spelling(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC, lowercase it, and collapse and trim whitespace.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Apply it to
    distinct values or master data, not to fact rows.
    """

    @F.pandas_udf("string")
    def to_lowercase_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC").str.lower()

    return F.trim(F.regexp_replace(to_lowercase_nfc(text), r"\p{IsWhite_Space}+", " "))
