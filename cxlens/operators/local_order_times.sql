-- Local drop-off time per primary leg, else the order's creation time; one row for orders without one.
WITH legs AS (
  SELECT entity.id AS global_entity_id, platform_order_code, timezone, created_at,
         unnest(deliveries) AS leg,
         CAST(generate_subscripts(deliveries, 1) - 1 AS BIGINT) AS leg_index
  FROM logistics_orders
), prim AS (
  SELECT * FROM legs WHERE leg.is_primary
), orders AS (
  SELECT entity.id AS global_entity_id, platform_order_code, timezone, created_at FROM logistics_orders
), rows AS (
  SELECT global_entity_id, platform_order_code, leg_index,
         coalesce(timezone(timezone, leg.rider_dropped_off_at), timezone(timezone, created_at)) AS ordered_at_local
  FROM prim
  UNION ALL
  SELECT o.global_entity_id, o.platform_order_code, NULL::BIGINT, timezone(o.timezone, o.created_at)
  FROM orders o
  WHERE NOT EXISTS (SELECT 1 FROM prim p WHERE p.global_entity_id = o.global_entity_id
                    AND p.platform_order_code = o.platform_order_code
                    AND p.created_at = o.created_at)
)
SELECT global_entity_id, platform_order_code, leg_index, ordered_at_local,
       CAST(ordered_at_local AS DATE) AS ordered_at_date_local
FROM rows
