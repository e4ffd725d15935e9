-- Topping complaints refunded at 32-33 % of the basket, Q4 2023 refunds.
SELECT * FROM (
  SELECT r.created_date_local, c.order_id, o.gfv_gross_local, r.refund_value_local, c.local_contact_reason,
         r.refund_value_local / nullif(o.gfv_gross_local, 0) * 100 AS refund_percentage
  FROM contacts c
  JOIN refund_events r ON r.order_code = c.order_id
  JOIN order_facts o ON o.order_code = c.order_id
  WHERE c.local_contact_reason IN ('Wrong topping', 'wrong-topping', 'Missing topping', 'missing-topping')
    AND r.created_date_local BETWEEN DATE '2023-10-01' AND DATE '2023-12-31'
)
WHERE refund_percentage BETWEEN 32 AND 33
