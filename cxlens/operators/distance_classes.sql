-- Long or short distance per primary leg against the country's threshold.
WITH thr AS (
  SELECT country_code, max(distance_threshold_km) AS km FROM markets GROUP BY country_code
), legs AS (
  SELECT entity.id AS global_entity_id, platform_order_code, country_code,
         unnest(deliveries) AS leg,
         CAST(generate_subscripts(deliveries, 1) - 1 AS BIGINT) AS leg_index
  FROM logistics_orders
)
SELECT global_entity_id, platform_order_code, leg_index,
       leg.delivery_distance AS delivery_distance_in_meters,
       CASE WHEN leg.delivery_distance > thr.km * 1000 THEN 'Long Distance' ELSE 'Short Distance' END AS delivery_distance
FROM legs LEFT JOIN thr USING (country_code)
WHERE leg.is_primary
