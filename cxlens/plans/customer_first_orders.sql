-- Earliest platform order time and order count per customer.
SELECT customer_uuid, min(ordered_at_utc) AS first_order_all_at_utc, count(*) AS orders
FROM platform_orders WHERE customer_uuid IS NOT NULL GROUP BY customer_uuid
