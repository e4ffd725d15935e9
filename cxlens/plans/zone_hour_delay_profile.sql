-- Share of primary legs more than 20 and 40 minutes past the promise, per market, zone and local hour.
WITH legs AS (
    SELECT entity.id AS global_entity_id, zone_id,
           hour(timezone(timezone, created_at)) AS local_hour,
           timings.promised_delivery_time AS promised,
           unnest(deliveries) AS leg
    FROM logistics_orders
), timed AS (
    SELECT global_entity_id, zone_id, local_hour,
           leg.timings.actual_delivery_time / 60.0::DOUBLE - promised / 60.0::DOUBLE AS delay
    FROM legs
    WHERE coalesce(leg.is_primary, false)
)
SELECT global_entity_id, zone_id, local_hour,
       COUNT(*) AS primary_legs,
       COUNT(*) FILTER (WHERE delay > 20) AS legs_over_20,
       COUNT(*) FILTER (WHERE delay > 40) AS legs_over_40,
       (COUNT(*) FILTER (WHERE delay > 20))::DOUBLE / COUNT(*) AS share_over_20,
       (COUNT(*) FILTER (WHERE delay > 40))::DOUBLE / COUNT(*) AS share_over_40
FROM timed
WHERE delay IS NOT NULL
GROUP BY 1, 2, 3
