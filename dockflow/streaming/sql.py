"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from dockflow.plans.catalogue.sql import CURRENT_PRODUCTS
from dockflow.plans.ingest.sql import LATEST_EXPORTED_SCANS
from dockflow.plans.invoices.sql import DELIVERY_KEYS, INVOICE_LISTS
from dockflow.plans.scans.sql import TIMED_GAPS

_QUANTITY = "coalesce(sum(qtt_chek), 0)::BIGINT AS quantity"

STREAM_EXPORT_UPSERT = LATEST_EXPORTED_SCANS

STREAM_UNLOAD_TIMES = f"""
SELECT scan_id, rec_load_id, prod_id, next_scan_id, seconds, time_range FROM ({TIMED_GAPS})
"""

STREAM_WORK_SESSIONS = f"""
WITH marked AS (
    SELECT *, coll_date_time >= lag(coll_date_time) OVER w + INTERVAL 1 HOUR AS after_pause
    FROM load_verification WHERE rec_load_id IS NOT NULL AND coll_date_time IS NOT NULL
    WINDOW w AS (PARTITION BY rec_load_id ORDER BY coll_date_time)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER w AS pauses
    FROM marked WINDOW w AS (PARTITION BY rec_load_id ORDER BY coll_date_time)
)
SELECT rec_load_id, min(coll_date_time) AS session_start, max(coll_date_time) AS session_end,
       count(*) AS scans, {_QUANTITY}
FROM numbered GROUP BY rec_load_id, pauses
"""

STREAM_LOAD_PROGRESS = f"""
SELECT rec_load_id, count(*) AS scans, {_QUANTITY},
       min(coll_date_time) AS first_scan, max(coll_date_time) AS last_scan,
       last(scan_id ORDER BY coll_date_time, scan_id) FILTER (coll_date_time IS NOT NULL)
           AS last_scan_id,
       last(prod_id ORDER BY coll_date_time, scan_id) FILTER (coll_date_time IS NOT NULL)
           AS last_prod_id
FROM load_verification WHERE rec_load_id IS NOT NULL GROUP BY rec_load_id
"""

STREAM_HOURLY_THROUGHPUT = f"""
SELECT bus_un, date_trunc('hour', coll_date_time) AS hour_start, count(*) AS scans,
       count(DISTINCT rec_load_id) AS loads, {_QUANTITY}
FROM load_verification WHERE coll_date_time IS NOT NULL GROUP BY ALL
"""

STREAM_FAMILY_RECEIPTS = f"""
SELECT family_name,
       time_bucket(INTERVAL 6 HOUR, coll_date_time) - to_hours(6 * steps) AS period_start,
       count(*) AS scans, {_QUANTITY}
FROM load_verification LEFT JOIN ({CURRENT_PRODUCTS}) USING (prod_id), range(4) AS back(steps)
WHERE coll_date_time IS NOT NULL GROUP BY ALL
"""

STREAM_INVOICE_BACKFILL = f"""
SELECT rec_load_id, scans, coalesce(i.nf_keys, []) AS nf_keys, coalesce(i.nf_ids, []) AS nf_ids
FROM (SELECT rec_load_id, count(*) AS scans FROM load_verification GROUP BY rec_load_id)
LEFT JOIN ({INVOICE_LISTS}) i USING (rec_load_id) WHERE rec_load_id IS NOT NULL
"""

STREAM_DELIVERY_RECEIPTS = f"""
SELECT entrega_id, count(*) AS expected_keys,
       count(*) FILTER (nf_key IN (SELECT nf_key FROM inv_received_load)) AS received_keys,
       expected_keys = received_keys AS is_complete
FROM ({DELIVERY_KEYS}) GROUP BY entrega_id HAVING received_keys > 0
"""
