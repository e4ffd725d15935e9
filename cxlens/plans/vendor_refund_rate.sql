-- Refunded orders per valid order for each vendor, with the refunded value.
WITH orders AS (
    SELECT vendor_code, order_code, max(vendor_name) AS vendor_name
    FROM order_facts
    WHERE (status_code IN (621, 612, 68)
           OR contains(decline_reason_title, 'Customer never received the order'))
      AND vendor_code IS NOT NULL
    GROUP BY 1, 2
), refunded AS (
    SELECT order_code, CAST(SUM(CAST(refund_value_local AS DECIMAL(38, 9))) AS DOUBLE) AS refund_value
    FROM refund_events
    WHERE event_type = 'refund' AND global_entity_id = 'HOME_BD' AND order_code IS NOT NULL
      AND refund_value_local > 0
    GROUP BY 1
)
SELECT o.vendor_code, max(o.vendor_name) AS vendor_name,
       COUNT(*) AS valid_orders,
       COUNT(r.refund_value) AS refunded_orders,
       COALESCE(CAST(SUM(CAST(r.refund_value AS DECIMAL(38, 9))) AS DOUBLE), 0.0) AS refund_value,
       COUNT(r.refund_value)::DOUBLE / COUNT(*) AS refund_rate
FROM orders o
LEFT JOIN refunded r ON o.order_code = r.order_code
GROUP BY 1
