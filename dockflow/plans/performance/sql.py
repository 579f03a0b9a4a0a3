"""Reference DuckDB SQL for the performance reports, not optimised for scale."""

from dockflow.plans.catalogue.sql import (
    CURRENT_PRODUCTS,
    PRODUCT_SUPPLIER_NAMES,
    SUPPLIER_DIRECTORY,
)
from dockflow.plans.invoices.sql import DELIVERY_LOAD_LINKS
from dockflow.plans.scans.sql import LOAD_SPANS, TIMED_GAPS

FAMILY_GAPS = f"""
SELECT g.*, family_name FROM ({TIMED_GAPS}) g LEFT JOIN ({CURRENT_PRODUCTS}) USING (prod_id)
"""

LINKED_SPANS = f"""
SELECT * FROM entrega JOIN ({DELIVERY_LOAD_LINKS}) ON entrega_id = id
JOIN ({LOAD_SPANS}) USING (rec_load_id)
"""

LOAD_SUMMARY = f"""
SELECT rec_load_id, count(*) AS scans, count(DISTINCT prod_id) AS products,
       sum(qtt_chek)::BIGINT AS quantity, min(load_cr_date_time) AS created_at,
       min(coll_date_time) AS first_scan, max(coll_date_time) AS last_scan,
       date_diff('microsecond', created_at, first_scan) / 1e6 AS wait_seconds,
       date_diff('microsecond', first_scan, last_scan) / 1e6 AS unload_seconds,
       (SELECT max(seconds) FROM ({TIMED_GAPS}) g WHERE g.rec_load_id = s.rec_load_id)
           AS longest_gap_seconds,
       (SELECT count(*) FROM inv_received_load i WHERE i.rec_load_id = s.rec_load_id)
           AS invoice_rows
FROM load_verification s WHERE rec_load_id IS NOT NULL GROUP BY rec_load_id
"""

PEAK_OPEN_LOADS = f"""
WITH spans AS ({LOAD_SPANS}),
openings AS (SELECT first_scan AS instant, count(*) AS opened FROM spans GROUP BY ALL),
levels AS (
    SELECT instant, opened, count(*) AS open_loads
    FROM openings JOIN spans ON instant BETWEEN first_scan AND last_scan GROUP BY ALL
)
SELECT instant::DATE AS scan_date, sum(opened)::BIGINT AS loads_opened,
       max(open_loads) AS peak_open, first(instant ORDER BY open_loads DESC, instant) AS peak_at
FROM levels GROUP BY ALL
"""

CLIENT_MONTH_UNLOAD_ROLLUP = f"""
SELECT CASE grouping(bus_un, scan_month) WHEN 0 THEN 'client_month' WHEN 1 THEN 'client'
            ELSE 'total' END AS grain,
       bus_un, scan_month, count(*) AS gaps, count(DISTINCT rec_load_id) AS loads,
       sum(seconds) AS total_seconds, avg(seconds) AS mean_seconds,
       [count(*) FILTER (time_range = '0-1 min'), count(*) FILTER (time_range = '1-5 min'),
        count(*) FILTER (time_range = '5-10 min'), count(*) FILTER (time_range = '10-30 min'),
        count(*) FILTER (time_range = '30-60 min'), count(*) FILTER (time_range = '> 1 hora')]
           AS band_counts
FROM (SELECT *, date_trunc('month', coll_date_time)::DATE AS scan_month FROM ({TIMED_GAPS}))
GROUP BY ROLLUP (bus_un, scan_month) HAVING count(*) > 0
"""

DAILY_UNLOAD_TREND = f"""
WITH days AS (
    SELECT bus_un, coll_date_time::DATE AS scan_date, count(*) AS gaps, sum(seconds) AS total
    FROM ({TIMED_GAPS}) GROUP BY ALL
)
SELECT d.bus_un, d.scan_date, d.gaps, any_value(d.total) / d.gaps AS mean_seconds,
       sum(w.gaps)::BIGINT AS gaps_7d, sum(w.total) / sum(w.gaps) AS mean_seconds_7d
FROM days d JOIN days w ON w.bus_un = d.bus_un AND d.scan_date - w.scan_date BETWEEN 0 AND 6
GROUP BY d.bus_un, d.scan_date, d.gaps
"""

SLOWEST_PRODUCTS_PER_CLIENT = f"""
SELECT bus_un,
       (row_number() OVER (PARTITION BY bus_un ORDER BY median(micros) DESC, prod_id))::INTEGER
           AS position,
       prod_id, count(*) AS gaps, median(micros) / 1e6 AS median_seconds
FROM ({TIMED_GAPS}) WHERE bus_un IS NOT NULL AND prod_id IS NOT NULL
GROUP BY bus_un, prod_id HAVING count(*) >= 3 QUALIFY position <= 5
"""

FAMILY_UNLOAD_PROFILE = f"""
SELECT family_name, count(*) AS gaps, avg(seconds) AS mean_seconds,
       median(seconds) AS median_seconds, quantile_cont(seconds, 0.9) AS p90_seconds,
       sum(seconds) FILTER (qtt_chek > 0) / sum(qtt_chek) FILTER (qtt_chek > 0) AS seconds_per_unit
FROM ({FAMILY_GAPS}) GROUP BY family_name
"""

DURATION_OUTLIERS = f"""
WITH gaps AS ({FAMILY_GAPS}),
quartiles AS (
    SELECT family_name AS name, quantile_cont(seconds, 0.25) AS q1,
           quantile_cont(seconds, 0.75) AS q3
    FROM gaps GROUP BY family_name
)
SELECT scan_id, rec_load_id, prod_id, family_name, seconds, q3 + 1.5 * (q3 - q1) AS limit_seconds
FROM gaps JOIN quartiles ON family_name IS NOT DISTINCT FROM name WHERE seconds > limit_seconds
"""

PRODUCT_TIME_PARETO = f"""
WITH products AS (
    SELECT prod_id, count(*) AS gaps, sum(micros) AS total FROM ({TIMED_GAPS})
    WHERE prod_id IS NOT NULL GROUP BY prod_id
)
SELECT prod_id, gaps, total / 1e6 AS total_seconds, row_number() OVER w AS position,
       sum(total) OVER w / nullif(sum(total) OVER (), 0) AS cumulative_share
FROM products WINDOW w AS (ORDER BY total DESC, prod_id)
"""

SUPPLIER_UNLOAD_SCORECARD = f"""
WITH mentions AS (
    SELECT DISTINCT prod_id, unnest(supplier_ids) AS supp_id FROM ({PRODUCT_SUPPLIER_NAMES})
    WHERE doc_id IN (SELECT doc_id FROM ({CURRENT_PRODUCTS}))
), supplies AS (
    SELECT *, count(*) OVER (PARTITION BY prod_id) AS sharers
    FROM mentions JOIN ({SUPPLIER_DIRECTORY}) USING (supp_id)
)
SELECT supp_id, supp_leg_ent_name AS supplier_name, count(*) AS gaps,
       count(DISTINCT rec_load_id) AS loads, count(DISTINCT prod_id) AS products,
       sum(seconds) AS total_seconds, sum(seconds / sharers) AS shared_seconds
FROM ({TIMED_GAPS}) JOIN supplies USING (prod_id) GROUP BY ALL
"""

DELIVERY_PUNCTUALITY = f"""
SELECT id AS entrega_id, doca_id, data_agendamento, count(l.rec_load_id) AS loads,
       min(s.first_scan) AS first_scan, max(s.last_scan) AS last_scan,
       date_diff('microsecond', data_agendamento, min(s.first_scan)) / 1e6 AS delay_seconds
FROM entrega LEFT JOIN ({DELIVERY_LOAD_LINKS}) l ON l.entrega_id = id
LEFT JOIN ({LOAD_SPANS}) s ON s.rec_load_id = l.rec_load_id
GROUP BY id, doca_id, data_agendamento
"""

DOCK_UNLOAD_PERFORMANCE = f"""
WITH times AS (
    SELECT id, doca_id, tipo_veiculo,
           sum(date_diff('microsecond', first_scan, last_scan)) / 1e6 AS seconds
    FROM ({LINKED_SPANS}) GROUP BY ALL
)
SELECT doca_id, tipo_veiculo, count(*) AS deliveries, avg(seconds) AS mean_seconds,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM times GROUP BY ALL
"""

DOCK_OCCUPANCY = f"""
WITH days AS (
    SELECT DISTINCT doca_id, rec_load_id, first_scan, last_scan,
           unnest(generate_series(first_scan::DATE, last_scan::DATE, INTERVAL 1 DAY)) AS midnight
    FROM ({LINKED_SPANS}) WHERE doca_id IS NOT NULL
), periods AS (
    SELECT doca_id, midnight::DATE AS busy_date, greatest(first_scan, midnight) AS since,
           least(last_scan, midnight + INTERVAL 1 DAY) AS until
    FROM days WHERE since < until
), events AS (
    SELECT doca_id, busy_date, unnest([since, until]) AS instant, unnest([1, -1]) AS change
    FROM periods
), steps AS (
    SELECT *, sum(change) OVER w AS present,
           date_diff('microsecond', instant, lead(instant) OVER w) AS micros
    FROM events WINDOW w AS (PARTITION BY doca_id, busy_date ORDER BY instant)
)
SELECT doca_id, busy_date, count(*) FILTER (change = 1) AS loads,
       sum(micros) FILTER (present > 0) / 1e6 AS busy_seconds
FROM steps GROUP BY ALL
"""

DELIVERY_TRACK_RECORD = f"""
WITH uses AS (
    SELECT p.*, unnest(['dock', 'vehicle', 'driver']) AS resource,
           unnest([e.doca_id, veiculo_id, motorista_id]) AS resource_id
    FROM ({DELIVERY_PUNCTUALITY}) p JOIN entrega e ON id = entrega_id
), pairs AS (
    SELECT u.entrega_id, u.resource, u.resource_id, h.entrega_id AS other, h.last_scan,
           h.delay_seconds, date_diff('microsecond', h.first_scan, h.last_scan) / 1e6 AS seconds,
           h.last_scan >= u.data_agendamento - INTERVAL 28 DAY AS is_recent
    FROM uses u LEFT JOIN uses h
        ON h.resource = u.resource AND h.resource_id = u.resource_id
       AND h.entrega_id <> u.entrega_id AND h.last_scan < u.data_agendamento
    WHERE u.data_agendamento IS NOT NULL AND u.resource_id IS NOT NULL
)
SELECT entrega_id, resource, resource_id, count(other) AS earlier_deliveries,
       first(other ORDER BY last_scan DESC, other DESC) AS previous_entrega_id,
       count(*) FILTER (is_recent) AS recent_deliveries,
       avg(seconds) FILTER (is_recent) AS recent_unload_seconds,
       avg(delay_seconds) FILTER (is_recent) AS recent_delay_seconds
FROM pairs GROUP BY entrega_id, resource, resource_id
"""
