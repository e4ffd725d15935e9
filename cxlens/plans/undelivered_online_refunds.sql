-- Refunded online orders claimed as delivered but not received, 60 days to 2024-03-15.
WITH claims AS (
  SELECT DISTINCT strftime(created_date, '%V') AS contact_week, order_id, contact_reason_l3
  FROM contacts
  WHERE global_entity_id = 'HOME_BD' AND created_date >= DATE '2024-01-15' AND stakeholder = 'Customer'
    AND contact_reason_l3 = 'Order marked as delivered but didn''t receive'
), o AS (
  SELECT c.*, f.order_code, f.payment_type_title
  FROM claims c JOIN order_facts f ON c.order_id = f.order_code
  WHERE f.order_date >= DATE '2024-01-15' AND f.is_gross_order
    AND f.payment_type_title IN ('Online Payment', 'Mobile Wallet', 'Gateway Standalone', 'Gateway Online')
)
SELECT strftime(r.order_date_local, '%V') AS week, o.order_code, 'OP' AS payment_type_title, o.contact_reason_l3
FROM o JOIN refund_events r ON r.order_code = o.order_code
WHERE r.global_entity_id = 'HOME_BD' AND r.event_type = 'refund' AND r.refund_value_local > 0
