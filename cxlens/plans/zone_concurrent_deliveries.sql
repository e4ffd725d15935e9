-- Most deliveries under way at one moment, and their mean number, per zone and UTC hour.
WITH legs AS (
    SELECT row_number() OVER () AS leg, entity.id AS entity, zone_id, d.rider_picked_up_at AS up, d.rider_dropped_off_at AS off
    FROM (SELECT entity, zone_id, unnest(deliveries) AS d FROM logistics_orders)
    WHERE d.rider_picked_up_at < d.rider_dropped_off_at
), parts AS (
    SELECT entity, zone_id, hour, greatest(up, hour) AS up, least(off, hour + INTERVAL 1 HOUR) AS off
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', up), off, INTERVAL 1 HOUR)) AS hour FROM legs)
    WHERE off > hour
), moments AS (  -- the number under way is largest at some part's beginning
    SELECT a.entity, a.zone_id, a.hour, a.up, count(*) AS under_way
    FROM (SELECT DISTINCT entity, zone_id, hour, up FROM parts) a
    JOIN parts b ON a.entity IS NOT DISTINCT FROM b.entity AND a.zone_id IS NOT DISTINCT FROM b.zone_id
                AND a.hour = b.hour AND b.up <= a.up AND a.up < b.off
    GROUP BY ALL
), peaks AS (
    SELECT entity, zone_id, hour, max(under_way) AS peak FROM moments GROUP BY ALL
), means AS (
    SELECT entity, zone_id, hour, sum(date_diff('microsecond', up, off)) / 3600000000.0::DOUBLE AS mean FROM parts GROUP BY ALL
)
SELECT p.entity AS global_entity_id, p.zone_id, p.hour AS hour_start, p.peak AS peak_deliveries, m.mean AS mean_deliveries
FROM peaks p JOIN means m ON p.entity IS NOT DISTINCT FROM m.entity AND p.zone_id IS NOT DISTINCT FROM m.zone_id AND p.hour = m.hour
