"""DuckDB reference queries for the data quality checks, not optimised for scale."""

SCAN_VALIDATION = """
WITH checked AS (
    SELECT scan_id, rec_load_id, [
        CASE WHEN rec_load_id IS NULL THEN 'no_load' END,
        CASE WHEN coll_date_time IS NULL THEN 'no_time' END,
        CASE WHEN coll_date_time < load_cr_date_time THEN 'before_creation' END,
        CASE WHEN qtt_chek IS NULL OR qtt_chek <= 0 THEN 'bad_quantity' END,
        CASE WHEN NOT EXISTS (FROM product_doc p WHERE p.prod_id = s.prod_id)
             THEN 'unknown_product' END,
        CASE WHEN NOT EXISTS (FROM business_unit WHERE bus_un_id = bus_un)
             THEN 'unknown_client' END,
        CASE WHEN scan_id > min(scan_id) OVER (PARTITION BY rec_load_id, prod_id, bus_un, qtt_chek,
                                                            coll_date_time, load_cr_date_time)
             THEN 'repeat' END] AS findings
    FROM load_verification s
)
SELECT scan_id, rec_load_id, list_filter(findings, lambda name: name IS NOT NULL) AS problems
FROM checked WHERE len(problems) > 0
"""

REFERENCE_INTEGRITY = """
WITH children (child) AS (VALUES
    ('load_verification.prod_id'), ('load_verification.bus_un'), ('inv_received_load.rec_load_id'),
    ('entrega.doca_id'), ('entrega_nota_fiscal.entrega_id'), ('entrega_pedido.entrega_id'),
    ('entrega_nota_fiscal.nota_fiscal_id'), ('nota_fiscal_item.nota_fiscal_id')
), mentions (name, id, found) AS (
    SELECT 'load_verification.prod_id', prod_id, prod_id IN (SELECT prod_id FROM product_doc)
    FROM load_verification
    UNION ALL SELECT 'load_verification.bus_un', bus_un,
        bus_un IN (SELECT bus_un_id FROM business_unit) FROM load_verification
    UNION ALL SELECT 'inv_received_load.rec_load_id', rec_load_id,
        rec_load_id IN (SELECT rec_load_id FROM load_verification) FROM inv_received_load
    UNION ALL SELECT 'entrega.doca_id', doca_id,
        doca_id IN (SELECT doca_id FROM doca_atributo) FROM entrega
    UNION ALL SELECT 'entrega_nota_fiscal.entrega_id', entrega_id,
        entrega_id IN (SELECT id FROM entrega) FROM entrega_nota_fiscal
    UNION ALL SELECT 'entrega_pedido.entrega_id', entrega_id,
        entrega_id IN (SELECT id FROM entrega) FROM entrega_pedido
    UNION ALL SELECT 'entrega_nota_fiscal.nota_fiscal_id', nota_fiscal_id,
        nota_fiscal_id IN (SELECT id FROM nota_fiscal) FROM entrega_nota_fiscal
    UNION ALL SELECT 'nota_fiscal_item.nota_fiscal_id', nota_fiscal_id,
        nota_fiscal_id IN (SELECT id FROM nota_fiscal) FROM nota_fiscal_item
)
SELECT child, count(name) AS child_rows, count(name) - count(id) AS null_rows,
       count(id) FILTER (found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT id) FILTER (found IS NOT TRUE) AS orphan_ids
FROM children LEFT JOIN mentions ON name = child GROUP BY child
"""

INVOICE_KEY_VALIDATION = """
WITH stored (source_table, row_id, nf_key) AS (
    SELECT 'nota_fiscal', id, chave FROM nota_fiscal
    UNION ALL SELECT 'inv_received_load', doc_id, nf_key FROM inv_received_load
), summed AS (
    SELECT *, list_sum([try_cast(nf_key[43 - n] AS INTEGER) * (2 + n % 8) FOR n IN range(43)]) % 11
               AS remainder
    FROM stored
)
SELECT source_table, row_id, nf_key,
       CASE WHEN coalesce(nf_key, '') = '' THEN 'missing'
            WHEN NOT regexp_full_match(nf_key, '[0-9]{44}') THEN 'format'
            WHEN nf_key[44] <> if(remainder < 2, 0, 11 - remainder)::VARCHAR THEN 'check_digit'
       END AS problem
FROM summed WHERE problem IS NOT NULL
"""

INVOICE_KEY_REPAIR = f"""
WITH damaged AS ({INVOICE_KEY_VALIDATION}), stored (source_table, row_id, nf_key) AS (
    SELECT 'nota_fiscal', id, chave FROM nota_fiscal
    UNION ALL SELECT 'inv_received_load', doc_id, nf_key FROM inv_received_load
), stripped AS (
    SELECT *, regexp_replace(nf_key, '[^0-9]', '', 'g') AS digits FROM stored
), summed AS (
    SELECT *, list_sum([try_cast(digits[43 - n] AS INTEGER) * (2 + n % 8) FOR n IN range(43)]) % 11
               AS remainder
    FROM stripped
), judged AS (
    SELECT *, len(digits) = 44 AND digits[44] = if(remainder < 2, 0, 11 - remainder)::VARCHAR AS ok
    FROM summed
), searched AS (
    SELECT j.*, (SELECT list(DISTINCT s.digits) FROM judged s WHERE s.ok
                 AND len(j.digits) BETWEEN 40 AND 44 AND starts_with(s.digits, j.digits[:43])) found
    FROM judged j SEMI JOIN damaged USING (source_table, row_id)
), repairs AS (
    SELECT source_table, row_id, nf_key,
           CASE WHEN ok THEN digits WHEN len(found) = 1 THEN found[1] END AS repaired_key,
           CASE WHEN ok THEN 'cleaned' WHEN len(found) = 1 THEN 'recovered'
                WHEN len(found) > 1 THEN 'ambiguous' ELSE 'unresolved' END AS outcome
    FROM searched
), final AS (
    SELECT source_table, coalesce(repaired_key, s.nf_key) AS nf_key
    FROM stored s LEFT JOIN repairs USING (source_table, row_id)
)
SELECT *, (SELECT count(*) FROM final f
           WHERE f.source_table <> r.source_table AND f.nf_key = r.repaired_key) AS counterparts
FROM repairs r
"""
