-- Refunds of contacted gross orders as a fraction of order value, Q4 2023.
WITH o AS (
  SELECT DISTINCT order_code, gmv_gross_local, status_code FROM order_facts
  WHERE order_date BETWEEN DATE '2023-10-01' AND DATE '2023-12-31' AND is_gross_order AND order_code IS NOT NULL
    AND order_code IN (SELECT order_id FROM contacts WHERE global_entity_id = 'HOME_BD' AND stakeholder = 'Customer'
                       AND created_date BETWEEN DATE '2023-10-01' AND DATE '2023-12-31')
)
SELECT strftime(r.created_date, '%B') AS month, o.order_code, o.status_code, r.vertical,
       r.refund_value_local, o.gmv_gross_local,
       round(r.refund_value_local / nullif(o.gmv_gross_local, 0) * 10000, 0) / 10000 + 0.0 AS refund_ratio
FROM o JOIN refund_events r ON r.order_code = o.order_code
WHERE r.global_entity_id = 'HOME_BD' AND r.event_type = 'refund' AND r.refund_value_local > 0
  AND r.created_date BETWEEN DATE '2023-10-01' AND DATE '2023-12-31'
