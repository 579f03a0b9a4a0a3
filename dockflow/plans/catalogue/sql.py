"""DuckDB reference queries for the master data reports, not optimized for scale."""

CURRENT_PRODUCTS = """
SELECT * FROM product_doc QUALIFY doc_id = max(doc_id) OVER (PARTITION BY prod_id)
"""

SUPPLIER_DIRECTORY = """
SELECT supp_id, doc_id, supp_leg_ent_name FROM supplier_doc
QUALIFY doc_id = max(doc_id) OVER (PARTITION BY supp_id)
"""

PRODUCT_SUPPLIER_NAMES = f"""
WITH arrays AS (
    SELECT doc_id, json_extract(CASE WHEN json_valid(supp) THEN supp END, '$[*]') AS elements
    FROM product_doc
), elements AS (
    SELECT doc_id, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM arrays
), mentions AS (
    SELECT doc_id, place, try_cast(element ->> '$.suppId' AS BIGINT) AS id FROM elements
    WHERE json_type(element, '$.suppId') = 'NULL'
       OR json_type(element, '$.suppId') IN ('BIGINT', 'UBIGINT') AND id IS NOT NULL
), lists AS (
    SELECT m.doc_id, list(id ORDER BY place) AS ids,
           list(supp_leg_ent_name ORDER BY place) FILTER (s.doc_id IS NOT NULL) AS known
    FROM mentions m LEFT JOIN ({SUPPLIER_DIRECTORY}) s ON id IS NOT DISTINCT FROM supp_id
    GROUP BY m.doc_id
)
SELECT doc_id, prod_id, coalesce(ids, []) AS supplier_ids, coalesce(known, []) AS supplier_names
FROM product_doc LEFT JOIN lists USING (doc_id)
"""

MASTER_DATA_CONFLICTS = """
WITH records (entity, entity_id, doc_id, name) AS (
    SELECT 'product', prod_id, doc_id, family_name FROM product_doc
    UNION ALL SELECT 'client', bus_un_id, doc_id, bus_un_leg_ent_name FROM business_unit
    UNION ALL SELECT 'supplier', supp_id, doc_id, supp_leg_ent_name FROM supplier_doc
), conflicts AS (
    SELECT entity, entity_id, count(*) AS records, list(name ORDER BY doc_id) AS names,
           count(DISTINCT [name]) > 1 AS names_differ
    FROM records GROUP BY ALL HAVING count(*) > 1
)
SELECT *, CASE entity
    WHEN 'product' THEN
        (SELECT count(*) FROM load_verification WHERE prod_id IS NOT DISTINCT FROM entity_id)
    WHEN 'client' THEN
        (SELECT count(*) FROM load_verification WHERE bus_un IS NOT DISTINCT FROM entity_id)
    END AS scans
FROM conflicts
"""

SUPPLIER_NAME_DUPLICATES = rf"""
WITH spelled AS (
    SELECT supp_id, supp_leg_ent_name AS supplier_name,
           trim(regexp_replace(lower(nfc_normalize(supplier_name)), '[\t-\r\x85\pZ]+', ' ', 'g'))
               AS spelling
    FROM ({SUPPLIER_DIRECTORY}) WHERE supp_id IS NOT NULL
)
SELECT supp_id, supplier_name, min(supp_id) OVER w AS lowest_supp_id, count(*) OVER w AS suppliers
FROM spelled WHERE spelling <> '' WINDOW w AS (PARTITION BY spelling) QUALIFY suppliers > 1
"""
