-- Share of each dark store's gross orders per week that the customer or logistics cancelled.
WITH orders AS (
    SELECT DISTINCT vendor_code, CAST(date_trunc('week', order_date) AS DATE) AS week_start, order_code, status_name
    FROM order_facts
    WHERE is_gross_order AND lower(vertical_type) = 'darkstores'
)
SELECT vendor_code, week_start, COUNT(*) AS orders,
       COUNT(*) FILTER (status_name = '64 - customer cancelled - vendor informed') AS customer_cancelled,
       COUNT(*) FILTER (status_name = '631 - Logistics Cancellation') AS logistics_cancelled,
       COUNT(*) FILTER (status_name IN ('64 - customer cancelled - vendor informed',
                                        '631 - Logistics Cancellation'))::DOUBLE / COUNT(*) AS cancellation_rate
FROM orders
GROUP BY 1, 2
