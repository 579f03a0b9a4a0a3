"""Arithmetic on UTC ``timestamp_ntz`` values that is independent of the session time zone.

``timestampdiff`` and ``date_trunc`` convert these values through the session time zone, shifting
times that fall in a daylight-saving gap. Interval arithmetic does not, so it is used throughout.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockflow.functions import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
# JSON options that preserve microsecond precision.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_HOUR_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_TIME = rf"\A(?!0000)\d{{4}}-\d\d-\d\d[T ]{_HOUR_MINUTE}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOUR_MINUTE})?\z"


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole microseconds from ``start`` to ``end``, or null if either is null."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr(_MICROSECOND)
    )


def to_seconds(micros: ColumnOrName) -> Column:
    """Convert microseconds of any numeric type to fractional seconds."""
    return as_column(micros).cast("double") / MICROS_PER_SECOND


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional seconds from ``start`` to ``end``, or null if either is null."""
    return to_seconds(micros_between(start, end))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(F.expr(_EPOCH), timestamp)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * as_column(micros)


def floor_to(micros: ColumnOrName, step: int) -> Column:
    """Round ``micros`` down to a multiple of ``step``, including negative (pre-1970) values."""
    return as_column(micros) - F.pmod(as_column(micros), F.lit(step))


def _raise_if_unparsed(parsed: Column, text: Column) -> Column:
    error = F.raise_error(F.concat(F.lit("Malformed time: "), text))
    return F.when(text.isNotNull(), F.coalesce(parsed, error))


def parse_iso_time(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse ``YYYY-MM-DD[T ]HH:MM:SS[.ffffff][Z|±HH:MM]`` to UTC; a missing offset means UTC.

    Other formats and invalid dates return null, or fail the job if ``strict`` is set.
    """
    text = as_column(text)
    sign = F.substring(text, -6, 1)
    offset = F.make_dt_interval(
        hours=F.concat(sign, F.substring(text, -5, 2)).try_cast("int"),
        mins=F.concat(sign, F.substring(text, -2, 2)).try_cast("int"),
    )
    utc_time = F.left(text, F.length(text) - 6).try_cast("timestamp_ntz") - offset
    parsed = F.when(
        text.rlike(_ISO_TIME),
        F.when(sign.isin("+", "-"), utc_time).otherwise(text.try_cast("timestamp_ntz")),
    )
    return _raise_if_unparsed(parsed, text) if strict else parsed


def parse_time(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse text in ISO format or a Spark datetime ``pattern`` to UTC; fail on malformed input."""
    text = as_column(text)
    if pattern is None:
        return parse_iso_time(text, strict=True)
    if re.search("[XxZzOV]", re.sub("'[^']*'", "", pattern)):
        instant = F.try_to_timestamp(text, F.lit(pattern))
        return _raise_if_unparsed(from_epoch_micros(F.unix_micros(instant)), text)
    return parse_time(F.concat(text, F.lit(" Z")), f"{pattern} X")
