"""DuckDB SQL reference queries for the invoice reports, not optimized for scale."""

INVOICE_LISTS = """
SELECT rec_load_id, list(nf_key ORDER BY doc_id) AS nf_keys, list(nf_id ORDER BY doc_id) AS nf_ids
FROM inv_received_load GROUP BY rec_load_id
"""

LOAD_INVOICE_LISTS = f"""
SELECT * FROM ({INVOICE_LISTS})
WHERE rec_load_id IN (SELECT rec_load_id FROM load_verification GROUP BY ALL HAVING count(*) > 1)
"""

INVOICE_ITEM_SUMMARY = """
SELECT nota_fiscal_id, count(*) AS item_lines,
       string_agg(coalesce(descricao, 'None'), ', ' ORDER BY item_id) AS descriptions,
       string_agg(coalesce(tipo_embalagem, 'None'), ', ' ORDER BY item_id) AS packagings,
       string_agg(coalesce(quantidade_vendida_embalagem::VARCHAR, 'None'), ', ' ORDER BY item_id)
           AS quantities,
       string_agg(coalesce(valor_embalagem::VARCHAR, 'None'), ', ' ORDER BY item_id) AS prices,
       sum(quantidade_vendida_embalagem * valor_embalagem::DECIMAL(38, 2)) AS total_value
FROM nota_fiscal_item WHERE nota_fiscal_id IS NOT NULL GROUP BY nota_fiscal_id
"""

INVOICE_ITEM_CSV_ROUND_TRIP = """
SELECT item_id, nota_fiscal_id, nullif(chave, '') AS chave, nullif(descricao, '') AS descricao,
       nullif(tipo_embalagem, '') AS tipo_embalagem, quantidade_vendida_embalagem, valor_embalagem
FROM nota_fiscal_item LEFT JOIN nota_fiscal ON id = nota_fiscal_id
"""

ITEM_PRICE_OUTLIERS = """
WITH priced AS (
    SELECT *, (valor_embalagem::DECIMAL(38, 2) * 100)::BIGINT AS cents, count(*) OVER w AS lines,
           median(cents) OVER w AS usual
    FROM nota_fiscal_item WHERE descricao <> '' AND valor_embalagem > 0
    WINDOW w AS (PARTITION BY descricao, tipo_embalagem)
)
SELECT item_id, nota_fiscal_id, descricao, valor_embalagem, usual / 100 AS median_price
FROM priced WHERE lines >= 5 AND (cents > 3 * usual OR 3 * cents < usual)
"""

DELIVERY_KEYS = """
SELECT DISTINCT entrega_id, chave AS nf_key
FROM entrega_nota_fiscal JOIN nota_fiscal ON id = nota_fiscal_id
WHERE chave <> '' AND entrega_id IN (SELECT id FROM entrega)
"""

DELIVERY_LOAD_LINKS = f"""
SELECT entrega_id, rec_load_id, count(DISTINCT nf_key) AS shared_keys,
       list(DISTINCT nf_key ORDER BY nf_key) AS nf_keys
FROM ({DELIVERY_KEYS}) JOIN inv_received_load USING (nf_key)
WHERE rec_load_id IS NOT NULL GROUP BY ALL
"""

INVOICE_RECONCILIATION = """
WITH registered AS (SELECT chave AS nf_key, count(*) AS n FROM nota_fiscal GROUP BY ALL),
received AS (
    SELECT nf_key, count(*) AS n, count(DISTINCT rec_load_id) AS load_count
    FROM inv_received_load GROUP BY ALL
)
SELECT nf_key, coalesce(registered.n, 0) AS registrations, coalesce(received.n, 0) AS receipts,
       coalesce(load_count, 0) AS loads,
       CASE WHEN receipts = 0 THEN 'registered_only' WHEN registrations = 0 THEN 'received_only'
            ELSE 'matched' END AS outcome
FROM registered FULL JOIN received USING (nf_key) WHERE nf_key <> ''
"""

QUANTITY_RECONCILIATION = """
WITH counts AS (
    SELECT rec_load_id, sum(qtt_chek)::BIGINT AS counted
    FROM (SELECT DISTINCT * EXCLUDE (scan_id) FROM load_verification)
    WHERE rec_load_id IS NOT NULL GROUP BY ALL
), bills AS (
    SELECT rec_load_id, count(DISTINCT id) AS n,
           sum(quantidade_vendida_embalagem)::BIGINT AS invoiced
    FROM (SELECT DISTINCT rec_load_id, id FROM inv_received_load JOIN nota_fiscal ON chave = nf_key
          WHERE chave <> '')
    LEFT JOIN nota_fiscal_item ON nota_fiscal_id = id GROUP BY ALL
)
SELECT rec_load_id, coalesce(n, 0) AS invoices, counted, invoiced, counted - invoiced AS difference
FROM counts LEFT JOIN bills USING (rec_load_id)
"""
