-- Refunded share of the orders containing each item, and its lift over the share of all retail orders.
WITH r AS (
    SELECT DISTINCT order_code FROM refund_events WHERE global_entity_id = 'HOME_BD' AND refund_value_local > 0
), i AS (
    SELECT DISTINCT order_code, sku, order_code IN (SELECT order_code FROM r) AS refunded FROM order_items
), overall AS (
    SELECT count(DISTINCT order_code) FILTER (refunded) / count(DISTINCT order_code)::DOUBLE AS share FROM i
), s AS (
    SELECT sku, count(*) AS orders, count(*) FILTER (refunded) AS refunded_orders FROM i GROUP BY 1
)
SELECT sku, orders, refunded_orders, refunded_orders / orders::DOUBLE AS refund_rate,
       refunded_orders / orders::DOUBLE / nullif((SELECT share FROM overall), 0) AS lift
FROM s
