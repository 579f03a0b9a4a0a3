"""Array expressions that preserve element order and null elements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockflow.functions import ColumnOrName


def collect_sorted_structs(
    order: str, *fields: str, where: Column | None = None
) -> Column:
    """Aggregate rows into an array of structs sorted by the unique column ``order``.

    Unlike a plain ``collect_list``, the result is deterministic and preserves null values. Extract
    one field from every element with ``collect_sorted_structs(...)[field]``.
    """
    record = F.struct(order, *fields)
    return F.sort_array(
        F.collect_list(record if where is None else F.when(where, record))
    )


def null_to_empty_array(values: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())
