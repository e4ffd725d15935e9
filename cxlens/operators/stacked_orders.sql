-- Stacked deliveries over primary legs since 2023-09-01 (month start six months before 2024-03-15).
SELECT global_entity_id, order_code,
       CAST(sum(leg.stacked_deliveries) AS BIGINT) AS stacked_deliveries_count,
       coalesce(sum(leg.stacked_deliveries) > 0, false) AS is_stacked_order
FROM (
  SELECT entity.id AS global_entity_id, platform_order_code AS order_code, unnest(deliveries) AS leg
  FROM logistics_orders
  WHERE created_date >= DATE '2023-09-01' AND entity.id IN ('HOME_BD', 'SISTER_BD')
)
WHERE leg.is_primary
GROUP BY global_entity_id, order_code
