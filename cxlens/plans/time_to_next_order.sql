-- Share of customers who ordered again, by full days since a fine, late or failed order.
WITH o AS (
    SELECT *, min(ordered_at_utc) OVER (PARTITION BY customer_uuid ORDER BY ordered_at_utc
               RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND UNBOUNDED FOLLOWING) AS next_at
    FROM platform_orders WHERE customer_uuid IS NOT NULL AND ordered_at_utc < TIMESTAMP '2024-03-15 00:00:00'
), waits AS (
    SELECT global_entity_id, next_at IS NOT NULL AS ended,
           CASE WHEN is_failed_order THEN 'failed'
                WHEN EXISTS (SELECT 1 FROM logistics_orders l WHERE l.entity.id = o.global_entity_id AND l.platform_order_code = o.code
                             AND l.timings.actual_delivery_time - l.timings.promised_delivery_time > 40 * 60) THEN 'late'
                ELSE 'fine' END AS experience,
           date_diff('microsecond', ordered_at_utc, coalesce(next_at, TIMESTAMP '2024-03-15 00:00:00')) // 86400000000 AS day
    FROM o
), days AS (
    SELECT global_entity_id, experience, day, count(*) AS n, count(*) FILTER (ended) AS returned FROM waits GROUP BY ALL
), risks AS (
    SELECT *, sum(n) OVER (PARTITION BY global_entity_id, experience ORDER BY day DESC)::BIGINT AS waiting FROM days
)
SELECT global_entity_id, experience, day, waiting, returned, returned_share
FROM (SELECT *, 1 - product(1 - returned / waiting::DOUBLE) OVER (PARTITION BY global_entity_id, experience ORDER BY day) AS returned_share FROM risks)
WHERE returned > 0
