"""Exact duplicate detection, so that expensive processing runs once per distinct text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.documents import id_sort_key
from dockflow.llm.steps import materialize_for_join
from dockflow.operators.joins import lookup

# A 128-bit digest makes collisions negligible even across tens of billions of texts.
DIGEST = ["text_hash", "second_hash"]


def add_duplicate_stats(docs: DataFrame) -> DataFrame:
    """Add the text digest, ``first_id`` and occurrence count (``copies``) to keyed documents."""
    docs = docs.withColumn("second_hash", F.xxhash64(F.lit("second"), "text"))
    duplicate_stats = (
        docs.groupBy(*DIGEST)
        .agg(F.min(id_sort_key()).alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return lookup(docs, materialize_for_join(duplicate_stats), DIGEST).withColumns(
        {
            "first_id": F.coalesce("first_id", id_sort_key()),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )
