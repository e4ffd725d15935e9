-- Per ISO week of the order: not-received online claims and the share refunded.
WITH claims AS (
  SELECT DISTINCT order_id FROM contacts
  WHERE global_entity_id = 'HOME_BD' AND created_date >= DATE '2024-01-15' AND stakeholder = 'Customer'
    AND contact_reason_l3 = 'Order marked as delivered but didn''t receive'
), o AS (
  SELECT DISTINCT f.order_code, strftime(f.order_date, '%V') AS week
  FROM claims c JOIN order_facts f ON c.order_id = f.order_code
  WHERE f.order_date >= DATE '2024-01-15' AND f.is_gross_order
    AND f.payment_type_title IN ('Online Payment', 'Mobile Wallet', 'Gateway Standalone', 'Gateway Online')
), r AS (
  SELECT DISTINCT order_code FROM refund_events
  WHERE global_entity_id = 'HOME_BD' AND event_type = 'refund' AND refund_value_local > 0
)
SELECT week, count(*) AS claimed_orders, count(r.order_code) AS refunded_orders,
       count(r.order_code) / count(*)::DOUBLE AS refund_rate
FROM o LEFT JOIN r USING (order_code)
GROUP BY week
