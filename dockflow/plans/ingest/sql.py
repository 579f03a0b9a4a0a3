"""DuckDB SQL reference queries for the ingest jobs, not optimized for scale."""

from dockflow.plans.catalogue.sql import PRODUCT_SUPPLIER_NAMES
from dockflow.plans.invoices.sql import DELIVERY_LOAD_LINKS
from dockflow.plans.scans.sql import GAPS
from dockflow.sources.schemas import BOOKING_TABLES

DOCUMENTS = """
SELECT line_no, CASE WHEN json_valid(raw_line) THEN raw_line END AS document
FROM scan_export WHERE json_type(document) = 'OBJECT'
"""

DOCUMENT_FIELDS = rf"""
SELECT line_no, f.key AS field, f.type AS kind, f.value ->> '$' AS text,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN try_cast(text AS BIGINT) END AS number,
       CASE WHEN kind = 'VARCHAR' AND text NOT LIKE '0000%' AND regexp_full_match(text,
                '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?'
                || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
            THEN make_timestamp(epoch_us(try_cast(
                text || if(regexp_matches(text, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ)))
       END AS moment
FROM ({DOCUMENTS}), json_each(document) f
"""

PARSE_SCAN_TIMES = f"""
SELECT line_no, field, text AS raw_text, moment AS parsed FROM ({DOCUMENT_FIELDS})
WHERE field IN ('collDateTime', 'loadCrDateTime') AND kind = 'VARCHAR'
"""

SCAN_EXPORT_FIELDS = f"""
SELECT field,
       CASE WHEN f.kind = 'VARCHAR' THEN 'string'
            WHEN f.kind IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(f.kind)
            ELSE 'number' END AS kind,
       count(*) AS documents, count(*) / (SELECT count(*) FROM ({DOCUMENTS})) AS share,
       min(line_no) AS first_line_no
FROM ({DOCUMENT_FIELDS}) f GROUP BY 1, 2
"""

SCAN_EXPORT_INGEST = f"""
WITH scans AS (
    SELECT line_no,
           CASE WHEN NOT bool_or(field = '_id') THEN 'no_id'
                WHEN bool_or(field IN ('_id', 'recLoadId', 'prodId', 'busUn', 'qttChek')
                             AND number IS NULL) THEN 'bad_number'
                WHEN bool_or(field IN ('collDateTime', 'loadCrDateTime') AND moment IS NULL)
                     THEN 'bad_time'
                ELSE 'ok' END AS finding,
           max(number) FILTER (field = '_id') AS scan_id,
           max(number) FILTER (field = 'recLoadId') AS rec_load_id,
           max(number) FILTER (field = 'prodId') AS prod_id,
           max(number) FILTER (field = 'busUn') AS bus_un,
           max(number) FILTER (field = 'qttChek') AS qtt_chek,
           max(moment) FILTER (field = 'collDateTime') AS coll_date_time,
           max(moment) FILTER (field = 'loadCrDateTime') AS load_cr_date_time
    FROM ({DOCUMENT_FIELDS}) WHERE kind <> 'NULL' GROUP BY line_no
)
SELECT line_no, if(document IS NULL, 'not_object', coalesce(s.finding, 'no_id')) AS verdict,
       good.* EXCLUDE (line_no, finding)
FROM scan_export LEFT JOIN ({DOCUMENTS}) USING (line_no) LEFT JOIN scans s USING (line_no)
LEFT JOIN (FROM scans WHERE finding = 'ok') good USING (line_no)
"""

LATEST_EXPORTED_SCANS = f"""
SELECT * EXCLUDE (line_no, verdict), line_no, count(*) OVER w AS versions
FROM ({SCAN_EXPORT_INGEST}) WHERE verdict = 'ok'
WINDOW w AS (PARTITION BY scan_id) QUALIFY line_no = max(line_no) OVER w
"""

SCAN_UPSERT = f"""
WITH offered AS (SELECT * EXCLUDE (line_no, versions) FROM ({LATEST_EXPORTED_SCANS})),
changed AS (FROM offered EXCEPT FROM load_verification)
SELECT *, if(scan_id IN (SELECT scan_id FROM load_verification), 'updated', 'inserted') AS outcome
FROM changed
UNION ALL SELECT *, 'unchanged' FROM load_verification ANTI JOIN changed USING (scan_id)
"""

UNLOAD_TIMES_INCREMENTAL = f"""
WITH merged AS ({SCAN_UPSERT}),
touched AS (
    SELECT unnest([m.rec_load_id, s.rec_load_id]) AS id
    FROM merged m LEFT JOIN load_verification s USING (scan_id) WHERE outcome <> 'unchanged'
)
SELECT scan_id, rec_load_id, prod_id, qtt_chek, next_scan_id, seconds,
       EXISTS (FROM touched WHERE id = rec_load_id) AS refreshed
FROM (WITH load_verification AS (FROM merged) {GAPS})
"""

RELATIONAL_SNAPSHOT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
    FROM {table}
    """ for table, columns in BOOKING_TABLES.items() for column in columns)

PERIOD_LOAD_EXTRACT = f"""
WITH loads AS (
    SELECT rec_load_id FROM load_verification
    WHERE coll_date_time >= '2024-03-01' AND coll_date_time < '2024-04-01'
), scans AS (FROM load_verification SEMI JOIN loads USING (rec_load_id)
), products AS (FROM product_doc p SEMI JOIN scans s ON p.prod_id IS NOT DISTINCT FROM s.prod_id
), suppliers AS (
    SELECT unnest(supplier_ids) AS id
    FROM ({PRODUCT_SUPPLIER_NAMES}) SEMI JOIN products USING (doc_id)
), deliveries AS (
    FROM entrega WHERE id IN (
        SELECT entrega_id FROM ({DELIVERY_LOAD_LINKS}) SEMI JOIN loads USING (rec_load_id))
), carried AS (FROM entrega_nota_fiscal SEMI JOIN deliveries ON id = entrega_id
), firsts(table_name, first_id) AS (
    SELECT 'load_verification', scan_id FROM scans
    UNION ALL SELECT 'inv_received_load', doc_id
        FROM inv_received_load SEMI JOIN loads USING (rec_load_id)
    UNION ALL SELECT 'product_doc', doc_id FROM products
    UNION ALL SELECT 'business_unit', doc_id
        FROM business_unit SEMI JOIN scans ON bus_un_id IS NOT DISTINCT FROM bus_un
    UNION ALL SELECT 'supplier_doc', doc_id
        FROM supplier_doc SEMI JOIN suppliers ON supp_id IS NOT DISTINCT FROM id
    UNION ALL SELECT 'entrega', id FROM deliveries
    UNION ALL SELECT 'entrega_nota_fiscal', entrega_id FROM carried
    UNION ALL SELECT 'entrega_pedido', entrega_id
        FROM entrega_pedido SEMI JOIN deliveries ON id = entrega_id
    UNION ALL SELECT 'doca_atributo', row_id
        FROM doca_atributo a SEMI JOIN deliveries d ON a.doca_id IS NOT DISTINCT FROM d.doca_id
    UNION ALL SELECT 'nota_fiscal', id FROM nota_fiscal SEMI JOIN carried ON id = nota_fiscal_id
    UNION ALL SELECT 'nota_fiscal_item', item_id
        FROM nota_fiscal_item SEMI JOIN carried USING (nota_fiscal_id)
)
SELECT *, count(*) AS row_count FROM firsts GROUP BY ALL
"""
