"""Validation of 44-digit electronic invoice keys, which end in a modulo-11 check digit."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockflow.functions import ColumnOrName, as_column
from dockflow.functions.text import is_non_empty

KEY_DIGITS = 44
# Applied cyclically from right to left, starting at the digit before the check digit.
CHECK_DIGIT_WEIGHTS = (2, 3, 4, 5, 6, 7, 8, 9)


def key_problem(key: ColumnOrName) -> Column:
    """Return the first failed check ('missing', 'format' or 'check_digit'), or null if valid."""
    key = as_column(key)
    weights = [
        CHECK_DIGIT_WEIGHTS[offset % len(CHECK_DIGIT_WEIGHTS)]
        for offset in reversed(range(KEY_DIGITS - 1))
    ]
    digits = F.split(F.substring(key, 1, KEY_DIGITS - 1), "").cast("array<int>")
    terms = F.zip_with(digits, F.lit(weights), lambda digit, weight: digit * weight)
    weighted_sum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    # The check digit is 11 minus the remainder, except that remainders 0 and 1 both map to 0.
    check_digit = F.pmod(-weighted_sum, F.lit(11)) % 10
    return (
        F.when(~is_non_empty(key), "missing")
        .when(~key.rlike(rf"\A[0-9]{{{KEY_DIGITS}}}\z"), "format")
        .when(~key.endswith(check_digit.cast("string")), "check_digit")
    )
