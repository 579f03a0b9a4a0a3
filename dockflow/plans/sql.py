"""DuckDB reference query for the summary of a publishing run, not optimised for scale."""

from dockflow.plans.deliveries.sql import DELIVERY_MANIFEST
from dockflow.plans.mart.sql import UNLOAD_TIME_MART

PUBLISH_ALL_OUTPUTS = f"""
SELECT 'delivery_manifest' AS job, count(*) AS row_count, 19 AS column_count,
       count(DISTINCT entrega_id) AS distinct_ids
FROM ({DELIVERY_MANIFEST})
UNION ALL
SELECT 'unload_time_mart', count(*), 12, count(DISTINCT recLoadId) FROM ({UNLOAD_TIME_MART})
"""
