-- Home-market cancellations since 2024-03-05 whose status changed within 5 minutes of a rider pickup.
WITH base AS (
  SELECT DISTINCT ordered_at_date_local, code, status_updated_at_local, status_name
  FROM platform_orders
  WHERE global_entity_id = 'HOME_BD' AND created_date_utc >= DATE '2024-03-05' AND is_gross_order
    AND status_name IN ('64 - customer cancelled - vendor informed', '631 - Logistics Cancellation')
), legs AS (
  SELECT platform_order_code, timezone('Asia/Dhaka', unnest(deliveries).rider_picked_up_at) AS picked
  FROM logistics_orders
  WHERE entity.id = 'HOME_BD' AND created_date >= DATE '2024-03-05'
), j AS (
  SELECT b.*, l.picked, abs(date_sub('minute', b.status_updated_at_local, l.picked)) AS time_difference
  FROM base b JOIN legs l ON b.code = l.platform_order_code
)
SELECT ordered_at_date_local, code, status_updated_at_local, status_name,
       strftime(picked, '%H:%M:%S.%f') AS picked_up_time, time_difference
FROM j WHERE time_difference <= 5
