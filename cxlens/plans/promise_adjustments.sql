-- Tries every shift at which an order of the group starts or stops being on time, and none.
WITH o AS (
    SELECT entity.id AS m, zone_id AS z, hour(timezone(timezone, created_at)) AS h,
           timings.actual_delivery_time - timings.promised_delivery_time AS s
    FROM logistics_orders WHERE order_status = 'completed'
), g AS (
    SELECT * FROM o WHERE s IS NOT NULL
), tried AS (
    SELECT m, z, h, ceil((s - 300) / 60.0)::BIGINT AS shift FROM g
    UNION SELECT m, z, h, floor((s + 900) / 60.0)::BIGINT FROM g
    UNION SELECT m, z, h, 0 FROM g
), hit AS (
    SELECT g.m, g.z, g.h, shift, count(*) AS orders, count(*) FILTER (s BETWEEN -900 AND 300) AS now,
           count(*) FILTER (s - 60 * shift BETWEEN -900 AND 300) AS then_
    FROM g JOIN tried ON g.m = tried.m AND g.h = tried.h AND g.z IS NOT DISTINCT FROM tried.z GROUP BY ALL
)
SELECT m AS global_entity_id, z AS zone_id, h AS local_hour, orders, now / orders::DOUBLE AS on_time_rate,
       shift AS shift_minutes, then_ / orders::DOUBLE AS shifted_on_time_rate
FROM hit QUALIFY row_number() OVER (PARTITION BY m, z, h ORDER BY then_ DESC, abs(shift), shift DESC) = 1
