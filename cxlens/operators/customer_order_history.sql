-- Per customer over valid orders since 2023-09-17: orders, dark-store share, mean order value.
WITH o AS (
  SELECT DISTINCT customer_code, order_code, business_type_apac, gmv_gross_local
  FROM order_facts
  WHERE order_date >= DATE '2023-09-17' AND customer_code IS NOT NULL
    AND (status_code IN (621, 612, 68) OR contains(decline_reason_title, 'Customer never received the order'))
)
SELECT customer_code, count(*) AS orders,
       count(CASE WHEN business_type_apac = 'dmart' THEN order_code END) / count(*)::DOUBLE AS darkstore_share,
       CAST(CAST(sum(CAST(gmv_gross_local AS DECIMAL(38,9))) AS VARCHAR) AS DOUBLE)
         / nullif(count(gmv_gross_local), 0) AS avg_gmv
FROM o GROUP BY customer_code
