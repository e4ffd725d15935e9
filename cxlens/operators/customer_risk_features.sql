-- One row per home-market customer with the review sheet's history features.
WITH cust AS (
  SELECT DISTINCT code AS customer_code FROM customer_profiles WHERE global_entity_id = 'HOME_BD'
), v AS (
  SELECT DISTINCT customer_code, order_code, business_type_apac, gmv_gross_local
  FROM order_facts
  WHERE order_date >= DATE '2023-09-17' AND customer_code IS NOT NULL
    AND (status_code IN (621, 612, 68) OR contains(decline_reason_title, 'Customer never received the order'))
), h AS (
  SELECT customer_code, count(*) AS orders,
         count(CASE WHEN business_type_apac = 'dmart' THEN order_code END) / count(*)::DOUBLE AS darkstore_share,
         CAST(CAST(sum(CAST(gmv_gross_local AS DECIMAL(38,9))) AS VARCHAR) AS DOUBLE)
           / nullif(count(gmv_gross_local), 0) AS avg_gmv
  FROM v GROUP BY customer_code
), l AS (
  SELECT code AS customer_code,
         max(list_filter(snapshots, lambda s: s.snapshot_date_utc = DATE '2024-03-12')[1].associated_customer_count)
           AS associated_customer_count
  FROM customer_profiles
  WHERE global_entity_id = 'HOME_BD'
    AND len(list_filter(snapshots, lambda s: s.snapshot_date_utc = DATE '2024-03-12')) > 0
  GROUP BY code
), r AS (
  SELECT customer_code, count(DISTINCT order_code) AS refunded FROM refund_events
  WHERE global_entity_id = 'HOME_BD' AND order_date_local >= DATE '2023-09-17' AND customer_code IS NOT NULL
  GROUP BY customer_code
), i AS (
  SELECT stakeholder_id AS customer_code, count(DISTINCT contact_id) AS incidents FROM contacts
  WHERE global_entity_id = 'HOME_BD' AND created_date >= DATE '2023-09-17' AND stakeholder_id IS NOT NULL
  GROUP BY stakeholder_id
)
SELECT cust.customer_code, h.orders, h.darkstore_share, h.avg_gmv, l.associated_customer_count,
       r.refunded / nullif(h.orders, 0)::DOUBLE AS refund_rate,
       i.incidents / nullif(h.orders, 0)::DOUBLE AS incident_rate
FROM cust LEFT JOIN h USING (customer_code) LEFT JOIN l USING (customer_code)
     LEFT JOIN r USING (customer_code) LEFT JOIN i USING (customer_code)
