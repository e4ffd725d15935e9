-- Home-market survey comments since 2024-03-08 per order, sorted and joined by a space.
SELECT pd_order_code AS order_code, string_agg(customer_comments, ' ' ORDER BY customer_comments) AS csat_comments
FROM csat_responses
WHERE global_entity_id = 'HOME_BD' AND created_date_utc >= DATE '2024-03-08'
GROUP BY pd_order_code
