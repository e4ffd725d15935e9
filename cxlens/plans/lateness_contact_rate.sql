-- Share of completed deliveries with a customer contact, per market and lateness band
-- (minutes past the promise; bands include their upper bound).
WITH timed AS (
    SELECT DISTINCT entity.id AS global_entity_id, platform_order_code AS order_code,
           CASE
               WHEN timings.actual_delivery_time IS NULL OR timings.promised_delivery_time IS NULL
                   THEN 'unknown'
               WHEN (timings.actual_delivery_time - timings.promised_delivery_time) / 60.0 <= 0 THEN 'on time'
               WHEN (timings.actual_delivery_time - timings.promised_delivery_time) / 60.0 <= 10 THEN '0-10'
               WHEN (timings.actual_delivery_time - timings.promised_delivery_time) / 60.0 <= 20 THEN '10-20'
               WHEN (timings.actual_delivery_time - timings.promised_delivery_time) / 60.0 <= 40 THEN '20-40'
               ELSE 'over 40'
           END AS lateness_band
    FROM logistics_orders
    WHERE order_status = 'completed'
), contacted AS (
    SELECT DISTINCT global_entity_id, order_id AS order_code
    FROM contacts
    WHERE lower(trim(stakeholder)) = 'customer' AND order_id IS NOT NULL
)
SELECT t.global_entity_id, t.lateness_band,
       CASE t.lateness_band
           WHEN 'on time' THEN 1 WHEN '0-10' THEN 2 WHEN '10-20' THEN 3
           WHEN '20-40' THEN 4 WHEN 'over 40' THEN 5 ELSE 6
       END AS band_rank,
       COUNT(*) AS orders,
       COUNT(c.order_code) AS contacted_orders,
       COUNT(c.order_code)::DOUBLE / COUNT(*) AS contact_rate
FROM timed t
LEFT JOIN contacted c ON t.global_entity_id = c.global_entity_id AND t.order_code = c.order_code
GROUP BY 1, 2, 3
