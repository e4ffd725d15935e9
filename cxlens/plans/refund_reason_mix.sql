-- Refund value and refunded orders per market, month and reason of the order's earliest customer contact.
WITH per_order AS (
    SELECT global_entity_id, CAST(date_trunc('month', created_date) AS DATE) AS month_start, order_code,
           CAST(SUM(CAST(refund_value_local AS DECIMAL(38, 9))) AS DOUBLE) AS refund_value
    FROM refund_events
    WHERE event_type = 'refund' AND order_code IS NOT NULL AND refund_value_local > 0
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT global_entity_id, order_id AS order_code, contact_reason_l3,
           row_number() OVER (PARTITION BY global_entity_id, order_id
                              ORDER BY creation_timestamp NULLS FIRST, contact_id NULLS FIRST,
                                       contact_reason_l3 NULLS FIRST) AS rn
    FROM contacts
    WHERE lower(trim(stakeholder)) = 'customer' AND order_id IS NOT NULL
), first_reason AS (
    SELECT global_entity_id, order_code, contact_reason_l3 AS contact_reason FROM ranked WHERE rn = 1
), mix AS (
    SELECT p.global_entity_id, p.month_start, f.contact_reason,
           COUNT(*) AS refunded_orders,
           CAST(SUM(CAST(p.refund_value AS DECIMAL(38, 9))) AS DOUBLE) AS refund_value
    FROM per_order p
    LEFT JOIN first_reason f ON p.global_entity_id = f.global_entity_id AND p.order_code = f.order_code
    GROUP BY 1, 2, 3
)
SELECT global_entity_id, month_start, contact_reason, refunded_orders, refund_value,
       CASE WHEN SUM(refund_value) OVER (PARTITION BY global_entity_id, month_start) = 0 THEN NULL
            ELSE refund_value / SUM(refund_value) OVER (PARTITION BY global_entity_id, month_start) END
           AS value_share
FROM mix
