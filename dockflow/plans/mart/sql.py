"""Reference DuckDB SQL for the mart and its audits, not optimised for scale."""

from dockflow.plans.catalogue.sql import CURRENT_PRODUCTS, PRODUCT_SUPPLIER_NAMES
from dockflow.plans.invoices.sql import DELIVERY_LOAD_LINKS, INVOICE_LISTS
from dockflow.plans.scans.sql import GAPS, REPEATED_LOAD_SCANS

_PRODUCT_JOIN = "LEFT JOIN product_doc p ON g.prod_id IS NOT DISTINCT FROM p.prod_id"
_CLIENT_JOIN = "LEFT JOIN business_unit c ON g.bus_un IS NOT DISTINCT FROM c.bus_un_id"

BASE_MART = f"""
SELECT rec_load_id AS recLoadId, g.prod_id AS prodId, bus_un AS busUn, qtt_chek AS qttcheck,
       load_cr_date_time AS loadCrDateTime, seconds AS tempo_de_descarga, time_range,
       family_name AS Produto, bus_un_leg_ent_name AS Cliente,
       coalesce(supplier_names, []) AS Fornecedores
FROM ({GAPS}) g {_PRODUCT_JOIN} {_CLIENT_JOIN}
LEFT JOIN ({PRODUCT_SUPPLIER_NAMES}) s ON g.prod_id IS NOT DISTINCT FROM s.prod_id
"""

UNLOAD_TIME_MART = f"""
SELECT m.*, coalesce(nf_keys, []) AS nfKeys, coalesce(nf_ids, []) AS nfIds
FROM ({BASE_MART}) m LEFT JOIN ({INVOICE_LISTS}) ON rec_load_id = recLoadId
"""

FIRST_ROWS = f"""
SELECT * EXCLUDE (load_scans) FROM ({REPEATED_LOAD_SCANS}) ORDER BY scan_id LIMIT 10000
"""

SAMPLED_UNLOAD_MART = f"""
WITH first_scans AS ({FIRST_ROWS})
SELECT * REPLACE (replace(time_range, ' min', ' minutos') AS time_range)
FROM (WITH load_verification AS (FROM first_scans) {BASE_MART})
"""

INVOICE_COVERAGE = f"""
SELECT count(*) AS mart_rows, count(*) FILTER (n > 0) AS rows_with_invoice,
       (((200 * sum(n) + count(*)) // (2 * count(*)))::BIGINT * 0.01)::DECIMAL(18, 2)
           AS mean_invoices,
       max(n) AS max_invoices
FROM (SELECT len(nfKeys) AS n FROM ({UNLOAD_TIME_MART}))
"""

MULTI_INVOICE_ROWS = f"""
SELECT recLoadId, nfKeys, nfIds FROM ({UNLOAD_TIME_MART}) WHERE len(nfKeys) > 1
"""

ROW_COUNT_AUDIT = f"""
SELECT 'load_verification' AS stage, count(*) AS row_count FROM load_verification
UNION ALL SELECT 'product_doc', count(*) FROM product_doc
UNION ALL SELECT 'business_unit', count(*) FROM business_unit
UNION ALL SELECT 'supplier_doc', count(*) FROM supplier_doc
UNION ALL SELECT 'inv_received_load', count(*) FROM inv_received_load
UNION ALL SELECT 'distinct_loads', count(DISTINCT rec_load_id) FROM load_verification
UNION ALL SELECT 'repeated_load_scans', count(*) FROM ({REPEATED_LOAD_SCANS})
UNION ALL SELECT 'removed_scans', count(*)
          FROM load_verification ANTI JOIN ({REPEATED_LOAD_SCANS}) USING (scan_id)
UNION ALL SELECT 'durations', count(*) FROM ({GAPS})
UNION ALL SELECT 'with_product', count(*) FROM ({GAPS}) g {_PRODUCT_JOIN}
UNION ALL SELECT 'with_client', count(*) FROM ({GAPS}) g {_PRODUCT_JOIN} {_CLIENT_JOIN}
UNION ALL SELECT 'with_suppliers', count(*) FROM ({BASE_MART})
"""

UNLOAD_FACT_TABLE = f"""
WITH originals AS (
    SELECT min(scan_id) AS scan_id, * EXCLUDE (scan_id) FROM load_verification
    WHERE coll_date_time IS NOT NULL GROUP BY ALL
), products AS (
    SELECT p.prod_id, family_name, supplier_names AS known
    FROM ({CURRENT_PRODUCTS}) p JOIN ({PRODUCT_SUPPLIER_NAMES}) USING (doc_id)
), clients AS (
    SELECT bus_un_id AS bus_un, bus_un_leg_ent_name AS client_name FROM business_unit
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY bus_un_id)
)
SELECT scan_id, coll_date_time::DATE AS scan_date, rec_load_id, prod_id, bus_un, qtt_chek, seconds,
       family_name, client_name, coalesce(known, []) AS supplier_names,
       (SELECT count(DISTINCT nf_key) FROM inv_received_load i
        WHERE i.rec_load_id = g.rec_load_id AND nf_key <> '') AS invoices
FROM (WITH load_verification AS (FROM originals) {GAPS}) g
LEFT JOIN products USING (prod_id) LEFT JOIN clients USING (bus_un)
"""

DELIVERY_UNLOAD_MART = f"""
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY rec_load_id) AS deliveries FROM ({DELIVERY_LOAD_LINKS})
)
SELECT entrega_id, bus_un, family_name, client_name, doca_id, data_agendamento, tipo_veiculo,
       tipo_carga, tipo_volume, count(*) AS gaps, count(DISTINCT rec_load_id) AS loads,
       sum(qtt_chek)::BIGINT AS quantity, sum(seconds) AS total_seconds,
       sum(seconds / coalesce(deliveries, 1)) AS shared_seconds
FROM ({UNLOAD_FACT_TABLE}) LEFT JOIN links USING (rec_load_id) LEFT JOIN entrega ON id = entrega_id
GROUP BY ALL
"""
