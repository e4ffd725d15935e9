-- One row per leg: leg delivery minutes, order promise minutes and their difference.
SELECT global_entity_id, platform_order_code, created_date, leg_index,
       leg.is_primary AS is_primary,
       leg.timings.actual_delivery_time / 60.0::DOUBLE AS dt,
       promised / 60.0::DOUBLE AS pdt,
       leg.timings.actual_delivery_time / 60.0::DOUBLE - promised / 60.0::DOUBLE AS delay_in_min
FROM (
  SELECT entity.id AS global_entity_id, platform_order_code, created_date,
         timings.promised_delivery_time AS promised,
         unnest(deliveries) AS leg,
         CAST(generate_subscripts(deliveries, 1) - 1 AS BIGINT) AS leg_index
  FROM logistics_orders
)
