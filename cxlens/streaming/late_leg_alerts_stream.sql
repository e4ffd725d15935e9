-- Legs of any entity more than 40 minutes past the order's promise, one row per leg.
SELECT DISTINCT global_entity_id, platform_order_code, leg_index, created_date, delay_in_min
FROM (
  SELECT entity.id AS global_entity_id, platform_order_code, created_date,
         CAST(generate_subscripts(deliveries, 1) - 1 AS BIGINT) AS leg_index,
         unnest(deliveries).timings.actual_delivery_time / 60.0::DOUBLE
           - timings.promised_delivery_time / 60.0::DOUBLE AS delay_in_min
  FROM logistics_orders
)
WHERE delay_in_min > 40
