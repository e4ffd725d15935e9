-- Distinct gross orders per month name, Q4 2023.
SELECT strftime(order_date, '%B') AS month, count(DISTINCT order_code) AS total_orders
FROM order_facts
WHERE order_date BETWEEN DATE '2023-10-01' AND DATE '2023-12-31' AND is_gross_order
GROUP BY 1
