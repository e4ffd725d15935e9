-- Orders and refunds of each group of accounts that share a phone number.
-- Every profile has one phone key, so the groups are the sets of profiles sharing a key.
WITH p AS (
    SELECT DISTINCT global_entity_id AS m, code,
           mobile_country_code || regexp_replace(mobile_number, '[^0-9]', '', 'g') AS k
    FROM customer_profiles
), g AS (
    SELECT m, code, CASE WHEN k IS NULL THEN code ELSE min(code) OVER (PARTITION BY m, k) END AS group_id FROM p
), sizes AS (
    SELECT m, group_id, count(*) AS group_size FROM g GROUP BY 1, 2
), o AS (
    SELECT DISTINCT g.m, g.group_id, po.id, po.code AS o
    FROM g JOIN customer_profiles c ON c.global_entity_id = g.m AND c.code = g.code
    JOIN platform_orders po ON po.global_entity_id = g.m AND po.customer_uuid = c.uuid
), n AS (
    SELECT m, group_id, count(*) AS orders,
           count(*) FILTER (EXISTS (SELECT 1 FROM refund_events r WHERE r.global_entity_id = o.m AND r.order_code = o.o
                                    AND r.refund_value_local > 0)) AS refunded_orders
    FROM o GROUP BY 1, 2
), v AS (
    SELECT c.m, c.group_id, CAST(sum(CAST(r.refund_value_local AS DECIMAL(38, 9))) AS DOUBLE) AS refund_value
    FROM (SELECT DISTINCT m, group_id, o FROM o) c
    JOIN refund_events r ON r.global_entity_id = c.m AND r.order_code = c.o WHERE r.refund_value_local > 0 GROUP BY 1, 2
)
SELECT s.m AS global_entity_id, s.group_id, s.group_size, coalesce(n.orders, 0) AS orders,
       coalesce(n.refunded_orders, 0) AS refunded_orders, coalesce(v.refund_value, 0) AS refund_value,
       n.refunded_orders / n.orders::DOUBLE AS refund_rate
FROM sizes s LEFT JOIN n USING (m, group_id) LEFT JOIN v USING (m, group_id)
