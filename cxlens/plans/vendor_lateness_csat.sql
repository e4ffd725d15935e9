-- Mean survey score per vendor and order month for on-time, late and very late (over 40 minutes) orders.
WITH responses AS (
    SELECT ticket_id, pd_order_code AS order_code, csat_score
    FROM csat_responses
    WHERE global_entity_id = 'HOME_BD' AND csat_score IS NOT NULL AND pd_order_code IS NOT NULL
), lateness AS (
    SELECT DISTINCT order_code, lateness FROM (
        SELECT platform_order_code AS order_code,
               CASE
                   WHEN (timings.actual_delivery_time - timings.promised_delivery_time) / 60.0 <= 0 THEN 'on time'
                   WHEN (timings.actual_delivery_time - timings.promised_delivery_time) / 60.0 > 40 THEN 'very late'
                   WHEN (timings.actual_delivery_time - timings.promised_delivery_time) / 60.0 IS NOT NULL THEN 'late'
               END AS lateness
        FROM logistics_orders
        WHERE entity.id = 'HOME_BD'
    ) WHERE lateness IS NOT NULL
), vendors AS (
    SELECT order_code, vendor_code, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
           max(vendor_name) AS vendor_name
    FROM order_facts
    WHERE vendor_code IS NOT NULL
    GROUP BY 1, 2, 3
), joined AS (
    SELECT v.vendor_code, v.month_start, v.vendor_name, l.lateness, r.csat_score
    FROM responses r
    JOIN lateness l ON r.order_code = l.order_code
    JOIN vendors v ON r.order_code = v.order_code
)
SELECT vendor_code, max(vendor_name) AS vendor_name, month_start,
       COUNT(*) FILTER (WHERE lateness = 'on time') AS on_time_responses,
       AVG(csat_score) FILTER (WHERE lateness = 'on time') AS on_time_csat,
       COUNT(*) FILTER (WHERE lateness = 'late') AS late_responses,
       AVG(csat_score) FILTER (WHERE lateness = 'late') AS late_csat,
       COUNT(*) FILTER (WHERE lateness = 'very late') AS very_late_responses,
       AVG(csat_score) FILTER (WHERE lateness = 'very late') AS very_late_csat,
       AVG(csat_score) FILTER (WHERE lateness = 'on time')
           - AVG(csat_score) FILTER (WHERE lateness = 'very late') AS csat_gap
FROM joined
GROUP BY vendor_code, month_start
