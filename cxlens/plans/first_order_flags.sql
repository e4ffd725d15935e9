-- Platform orders placed at their customer's first-order time.
SELECT p.global_entity_id, p.code, p.ordered_at_utc,
       EXISTS (SELECT 1 FROM customer_profiles c WHERE c.uuid = p.customer_uuid
               AND c.first_order_all_at_utc = p.ordered_at_utc) AS is_new_customers
FROM platform_orders p
