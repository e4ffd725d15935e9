-- Order-level actual, promised and lateness minutes.
SELECT entity.id AS global_entity_id, platform_order_code, created_date,
       timings.actual_delivery_time / 60.0::DOUBLE AS dt,
       timings.promised_delivery_time / 60.0::DOUBLE AS pdt,
       (timings.actual_delivery_time - timings.promised_delivery_time) / 60.0::DOUBLE AS dt_from_pdt
FROM logistics_orders
