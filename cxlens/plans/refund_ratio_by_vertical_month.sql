-- Refund and order-value totals per refund month and vertical for contacted orders, Q4 2023.
WITH o AS (
  SELECT DISTINCT order_code, gmv_gross_local, status_code FROM order_facts
  WHERE order_date BETWEEN DATE '2023-10-01' AND DATE '2023-12-31' AND is_gross_order AND order_code IS NOT NULL
    AND order_code IN (SELECT order_id FROM contacts WHERE global_entity_id = 'HOME_BD' AND stakeholder = 'Customer'
                       AND created_date BETWEEN DATE '2023-10-01' AND DATE '2023-12-31')
), j AS (
  SELECT strftime(r.created_date, '%B') AS month, r.vertical, o.order_code, r.refund_value_local, o.gmv_gross_local
  FROM o JOIN refund_events r ON r.order_code = o.order_code
  WHERE r.global_entity_id = 'HOME_BD' AND r.event_type = 'refund' AND r.refund_value_local > 0
    AND r.created_date BETWEEN DATE '2023-10-01' AND DATE '2023-12-31'
), per_order AS (
  SELECT month, vertical, order_code, count(*) AS n,
         sum(CAST(refund_value_local AS DECIMAL(38,9))) AS refund,
         max(CAST(gmv_gross_local AS DECIMAL(38,9))) AS value
  FROM j GROUP BY ALL
)
SELECT month, vertical, CAST(sum(n) AS BIGINT) AS refunds,
       CAST(CAST(sum(refund) AS VARCHAR) AS DOUBLE) AS refund_value,
       CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) AS order_value,
       CAST(CAST(sum(refund) AS VARCHAR) AS DOUBLE) / nullif(CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE), 0) AS ratio
FROM per_order GROUP BY month, vertical
