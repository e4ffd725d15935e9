-- Monthly retail refund and compensation cost per valid order, 2023-11-01 to 2024-01-31.
WITH v AS (
  SELECT strftime(order_date, '%B') AS month, count(DISTINCT order_code) AS orders
  FROM order_facts
  WHERE order_date BETWEEN DATE '2023-11-01' AND DATE '2024-01-31'
    AND (status_code IN (621, 612, 68) OR contains(decline_reason_title, 'Customer never received the order'))
  GROUP BY 1
), c AS (
  SELECT strftime(order_date_local, '%B') AS month,
         CAST(CAST(sum(CAST(refund_value_local + comp_value_local AS DECIMAL(38,9))) AS VARCHAR) AS DOUBLE) AS cost
  FROM refund_events
  WHERE order_date_local BETWEEN DATE '2023-11-01' AND DATE '2024-01-31'
    AND vertical IN ('supermarket', 'health_and_wellness', 'electronics', 'convenience', 'Fruits & Vegetables',
                     'Minimarket', 'Butchery', 'beauty', 'Fishery', 'pets', 'mother_and_baby',
                     'stationery_and_books', 'flowers')
    AND is_pdc_refunded_or_compensated AND is_pdc_refunded AND is_reactive_comp AND is_compensated
  GROUP BY 1
)
SELECT month, round(cost / nullif(orders, 0) * 100, 0) / 100 + 0.0 AS cpo
FROM c JOIN v USING (month)
