"""DuckDB reference queries for the delivery reports, not optimized for scale."""

from dockflow.plans.invoices.sql import INVOICE_ITEM_SUMMARY

DOCK_VEHICLE_LISTS = """
SELECT doca_id, list(valor ORDER BY row_id) AS tipo_veiculo_doca
FROM doca_atributo WHERE doca_id IS NOT NULL AND atributo = 'tipo_veiculo' GROUP BY doca_id
"""

DOCK_CARGO_LISTS = """
SELECT doca_id, list(valor ORDER BY row_id) AS tipo_carga_doca
FROM doca_atributo WHERE doca_id IS NOT NULL AND atributo = 'tipo_carga' GROUP BY doca_id
"""

DELIVERY_MANIFEST = f"""
SELECT e.id AS entrega_id, chave, numero_pedido, descriptions AS descricao_itens,
       packagings AS tipo_embalagem, quantities AS quantidade_vendida_embalagem,
       prices AS valor_embalagem, e.doca_id, valor AS caracteristica, data_agendamento, veiculo_id,
       tipo_veiculo, motorista_id, tipo_veiculo_doca, tipo_carga, tipo_carga_doca, tipo_volume,
       quantidade_volume, status
FROM entrega e
JOIN entrega_nota_fiscal l ON l.entrega_id = e.id
LEFT JOIN nota_fiscal n ON n.id = l.nota_fiscal_id
LEFT JOIN ({INVOICE_ITEM_SUMMARY}) i ON i.nota_fiscal_id = l.nota_fiscal_id
LEFT JOIN entrega_pedido o ON o.entrega_id = e.id
LEFT JOIN ({DOCK_VEHICLE_LISTS}) v ON v.doca_id = e.doca_id
LEFT JOIN ({DOCK_CARGO_LISTS}) c ON c.doca_id = e.doca_id
LEFT JOIN (FROM doca_atributo WHERE atributo = 'caracteristica') f
       ON f.doca_id IS NOT DISTINCT FROM e.doca_id
"""

MANIFEST_FANOUT = """
WITH counted AS (
    SELECT id AS entrega_id, quantidade_volume,
           (SELECT count(*) FROM entrega_nota_fiscal l WHERE l.entrega_id = e.id) AS invoice_links,
           (SELECT count(*) FROM entrega_pedido o WHERE o.entrega_id = e.id) AS order_rows,
           (SELECT count(*) FROM doca_atributo f WHERE atributo = 'caracteristica'
            AND f.doca_id IS NOT DISTINCT FROM e.doca_id) AS feature_rows
    FROM entrega e
)
SELECT * EXCLUDE (quantidade_volume),
       invoice_links * greatest(order_rows, 1) * greatest(feature_rows, 1) AS manifest_rows,
       quantidade_volume * (manifest_rows - 1) AS excess_volume
FROM counted
"""

DELIVERY_MANIFEST_NESTED = """
WITH item_lists AS (
    SELECT nota_fiscal_id,
           list(struct_pack(descricao, tipo_embalagem, quantidade_vendida_embalagem,
                            valor_embalagem) ORDER BY item_id) AS lines
    FROM nota_fiscal_item GROUP BY nota_fiscal_id
), invoice_lists AS (
    SELECT entrega_id, list(struct_pack(nota_fiscal_id, chave, item_list := coalesce(lines, []))
                            ORDER BY nota_fiscal_id) AS carried
    FROM (SELECT DISTINCT * FROM entrega_nota_fiscal WHERE nota_fiscal_id IS NOT NULL)
    LEFT JOIN item_lists USING (nota_fiscal_id) LEFT JOIN nota_fiscal ON id = nota_fiscal_id
    GROUP BY entrega_id
)
SELECT id AS entrega_id, doca_id, data_agendamento, tipo_volume, quantidade_volume, status,
       coalesce((SELECT list_sort(list_distinct(list(numero_pedido))) FROM entrega_pedido o
                 WHERE o.entrega_id = e.id), []) AS order_numbers,
       coalesce((SELECT list_sort(list_distinct(list(valor))) FROM doca_atributo f
                 WHERE f.doca_id = e.doca_id AND atributo = 'caracteristica'), []) AS dock_features,
       coalesce(carried, []) AS invoices
FROM entrega e LEFT JOIN invoice_lists i ON i.entrega_id = e.id
"""

DELIVERY_GOODS_VALUE = """
WITH lines AS (
    SELECT *, quantidade_vendida_embalagem * valor_embalagem::DECIMAL(38, 2) AS worth
    FROM (SELECT id AS entrega_id FROM entrega)
    LEFT JOIN (SELECT DISTINCT * FROM entrega_nota_fiscal) USING (entrega_id)
    LEFT JOIN nota_fiscal_item USING (nota_fiscal_id)
), packagings AS (
    SELECT entrega_id, tipo_embalagem AS main_packaging FROM lines
    WHERE tipo_embalagem IS NOT NULL GROUP BY entrega_id, tipo_embalagem
    QUALIFY row_number() OVER (PARTITION BY entrega_id ORDER BY count(*) DESC, tipo_embalagem) = 1
)
SELECT entrega_id, count(DISTINCT nota_fiscal_id) AS invoices, count(item_id) AS item_lines,
       count(item_id) - count(worth) AS unpriced_lines, coalesce(sum(worth), 0) AS goods_value,
       main_packaging
FROM lines LEFT JOIN packagings USING (entrega_id) GROUP BY entrega_id, main_packaging
"""

DOCK_COMPATIBILITY = """
SELECT id AS entrega_id, e.doca_id, tipo_veiculo, tipo_carga,
       bool_or(lower(trim(valor, ' ')) = lower(trim(tipo_veiculo, ' ')))
           FILTER (atributo = 'tipo_veiculo') AS vehicle_ok,
       bool_or(lower(trim(valor, ' ')) = lower(trim(tipo_carga, ' ')))
           FILTER (atributo = 'tipo_carga') AS cargo_ok
FROM entrega e LEFT JOIN doca_atributo a ON a.doca_id = e.doca_id GROUP BY ALL
"""

DOCK_DAILY_SCHEDULE = """
SELECT doca_id, data_agendamento::DATE AS booked_date, tipo_volume, count(*) AS deliveries,
       count(*) FILTER (status = 'FINALIZADA') AS finished,
       count(*) FILTER (status = 'CANCELADA') AS cancelled,
       count(*) FILTER (status = 'NAO_COMPARECEU') AS no_shows,
       count(DISTINCT veiculo_id) AS vehicles,
       coalesce(sum(quantidade_volume), 0)::BIGINT AS booked_volume,
       coalesce(sum(quantidade_volume) FILTER (status = 'FINALIZADA'), 0)::BIGINT AS finished_volume
FROM entrega WHERE data_agendamento IS NOT NULL GROUP BY ALL
"""

BOOKING_CONFLICTS = """
WITH uses AS (
    SELECT id, data_agendamento AS booked, unnest(['dock', 'vehicle', 'driver']) AS resource,
           unnest([doca_id, veiculo_id, motorista_id]) AS resource_id
    FROM entrega WHERE status IS DISTINCT FROM 'CANCELADA'
)
SELECT a.id AS entrega_id, resource, resource_id, count(*) AS conflicts,
       min(b.id) AS lowest_other_id
FROM uses a JOIN uses b USING (resource, resource_id)
WHERE a.id <> b.id AND abs(date_diff('microsecond', a.booked, b.booked)) < 3600e6 GROUP BY ALL
"""

PURCHASE_ORDER_PROGRESS = """
SELECT numero_pedido, count(*) AS deliveries, count(*) FILTER (status = 'FINALIZADA') AS finished,
       min(data_agendamento) AS first_booked, max(data_agendamento) AS last_booked,
       last(id ORDER BY data_agendamento NULLS FIRST, id) AS latest_entrega_id,
       last(status ORDER BY data_agendamento NULLS FIRST, id) AS latest_status
FROM (SELECT DISTINCT * FROM entrega_pedido) JOIN entrega ON id = entrega_id
WHERE numero_pedido <> '' GROUP BY numero_pedido
"""

DELIVERY_GROUPS = """
WITH RECURSIVE members AS (
    SELECT DISTINCT * FROM (
        SELECT entrega_id, 'invoice ' || nota_fiscal_id AS tie FROM entrega_nota_fiscal
        UNION ALL SELECT entrega_id, 'order ' || nullif(numero_pedido, '') FROM entrega_pedido
    ) WHERE entrega_id IN (SELECT id FROM entrega)
), ties AS (
    SELECT DISTINCT a.entrega_id AS one, b.entrega_id AS other
    FROM members a JOIN members b USING (tie)
), reached (entrega_id, origin) AS (
    SELECT id, id FROM entrega
    UNION SELECT other, origin FROM reached JOIN ties ON one = entrega_id WHERE origin < other
)
SELECT entrega_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY entrega_id
"""
