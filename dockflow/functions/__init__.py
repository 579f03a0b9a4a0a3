"""Column expressions for timestamps, duration bands, JSON values, text and invoice keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, leaving Column expressions unchanged."""
    return F.col(value) if isinstance(value, str) else value
