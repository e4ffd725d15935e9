-- Refunded orders placed since 2023-09-17 over valid orders, per home-market customer.
WITH o AS (
  SELECT customer_code, count(DISTINCT order_code) AS orders FROM order_facts
  WHERE order_date >= DATE '2023-09-17' AND customer_code IS NOT NULL
    AND (status_code IN (621, 612, 68) OR contains(decline_reason_title, 'Customer never received the order'))
  GROUP BY customer_code
), r AS (
  SELECT customer_code, count(DISTINCT order_code) AS refunded_orders FROM refund_events
  WHERE global_entity_id = 'HOME_BD' AND order_date_local >= DATE '2023-09-17' AND customer_code IS NOT NULL
  GROUP BY customer_code
)
SELECT r.customer_code, r.refunded_orders, r.refunded_orders / nullif(o.orders, 0)::DOUBLE AS refund_rate
FROM r LEFT JOIN o USING (customer_code)
