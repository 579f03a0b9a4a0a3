"""Aggregations over linked loads that scale linearly when many loads and deliveries share a key.

A placeholder key used in both systems would join every such delivery to every such load. To avoid
this fan-out, loads with the same set of hot keys are grouped into a pool, which is aggregated once
and linked as a unit. A bundle is either a pool or a single load, and every load linked to a
delivery belongs to exactly one of that delivery's bundles.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.groups import group_digest, union_all
from dockflow.operators.joins import lookup, semi_join, anti_join
from dockflow.plans.invoices.receipts import get_load_invoice_keys
from dockflow.sources.schemas import LOAD_ID
from dockflow.storage.scratch import materialize, materialize_with_metrics

# A bundle is identified by either a load id or a pool id, which is a hash of the pool's hot keys.
BUNDLE_KEYS = [LOAD_ID, "pool"]
# A key received with more loads than this is a hot key. The threshold does not affect results.
CROWDED_ABOVE = 8


class LoadBundles:
    """Groups received loads into bundles, pooling those that have the same hot keys."""

    def __init__(self, receipts_df: DataFrame) -> None:
        self._received = get_load_invoice_keys(receipts_df)
        key_counts_df = self._received.groupBy("nf_key").count()
        self._crowded, metrics = materialize_with_metrics(
            key_counts_df.filter(F.col("count") > CROWDED_ABOVE)
        )
        self._pools = None
        if metrics["rows"]:
            pool_id = group_digest("nf_key")
            hot_key_loads_df = semi_join(self._received, self._crowded, "nf_key")
            self._pools = materialize(
                hot_key_loads_df.groupBy(LOAD_ID).agg(pool_id.alias("pool"))
            )

    def links(self, owner_keys_df: DataFrame, owner_column: str) -> DataFrame:
        """Return each owner's bundles, given distinct (``owner_column``, ``nf_key``) pairs."""

        def link_owners(keys_df: DataFrame, bundle_column: str) -> DataFrame:
            return (
                lookup(owner_keys_df, keys_df, "nf_key", "inner")
                .select(owner_column, bundle_column)
                .distinct()
            )

        if self._pools is None:
            return _with_null_pool(link_owners(self._received, LOAD_ID))
        hot_key_loads_df = semi_join(self._received, self._crowded, "nf_key")
        pool_links_df = link_owners(
            lookup(hot_key_loads_df, self._pools, LOAD_ID).drop(LOAD_ID).distinct(),
            "pool",
        )
        load_links_df = link_owners(
            anti_join(self._received, self._crowded, "nf_key"), LOAD_ID
        )
        remaining_df = anti_join(
            lookup(load_links_df, self._pools, LOAD_ID),
            pool_links_df,
            [owner_column, "pool"],
        )
        return union_all([remaining_df.drop("pool"), pool_links_df])

    def owner_counts(self, links_df: DataFrame) -> DataFrame:
        """Count the ``owners`` of each linked load, given the output of :meth:`links`."""
        counts_df = links_df.groupBy(*BUNDLE_KEYS).agg(F.count("*").alias("owners"))
        partial_counts = [counts_df.filter(F.isnull("pool"))]
        if self._pools is not None:
            partial_counts.append(
                lookup(self._pools, counts_df.drop(LOAD_ID), "pool", "inner")
            )
        return (
            union_all(partial_counts)
            .groupBy(LOAD_ID)
            .agg(F.sum("owners").alias("owners"))
        )

    def spread(
        self, per_load_df: DataFrame, aggregate_pools: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Union the per-load rows with the per-pool rows produced by ``aggregate_pools``.

        ``aggregate_pools`` receives the rows of all pooled loads with their ``pool``. A pooled load
        missing from ``per_load_df`` appears as a row of nulls.
        """
        if self._pools is None:
            return _with_null_pool(per_load_df)
        return union_all(
            [per_load_df, aggregate_pools(lookup(self._pools, per_load_df, LOAD_ID))]
        )


def _with_null_pool(df: DataFrame) -> DataFrame:
    return df.withColumn("pool", F.lit(None).cast("string"))
