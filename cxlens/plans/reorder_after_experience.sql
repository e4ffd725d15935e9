-- Share of orders followed by another of the same customer within 30 days, by lateness, failure and payback.
WITH o AS (
    SELECT global_entity_id, code, customer_uuid, ordered_at_utc,
           CAST(date_trunc('month', ordered_at_date_local) AS DATE) AS month_start,
           coalesce(is_failed_order, false) AS is_failed,
           min(ordered_at_utc) OVER (PARTITION BY customer_uuid ORDER BY ordered_at_utc
               RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND INTERVAL 30 DAY FOLLOWING) AS next_at
    FROM platform_orders WHERE customer_uuid IS NOT NULL AND ordered_at_utc IS NOT NULL
), flagged AS (
    SELECT o.*,
           EXISTS (SELECT 1 FROM logistics_orders l WHERE l.entity.id = o.global_entity_id AND l.platform_order_code = o.code
                   AND (l.timings.actual_delivery_time - l.timings.promised_delivery_time) > 40 * 60) AS is_late,
           EXISTS (SELECT 1 FROM refund_events r WHERE r.global_entity_id = o.global_entity_id AND r.order_code = o.code
                   AND (r.refund_value_local > 0 OR r.comp_value_local > 0)) AS is_paid_back
    FROM o WHERE ordered_at_utc < TIMESTAMP '2024-02-14 00:00:00'
)
SELECT global_entity_id, month_start, is_late, is_failed, is_paid_back, count(*) AS orders,
       count(next_at) AS reordered, count(next_at) / count(*)::DOUBLE AS reorder_rate
FROM flagged GROUP BY 1, 2, 3, 4, 5
