-- The day from which each vendor's orders were late clearly more or less often than before.
WITH timed AS (
    SELECT platform_order_code AS order_code, max(timings.actual_delivery_time - timings.promised_delivery_time) > 5 * 60 AS late
    FROM logistics_orders WHERE entity.id = 'HOME_BD' GROUP BY 1 HAVING late IS NOT NULL
), o AS (
    SELECT f.vendor_code, f.order_date, t.late
    FROM (SELECT DISTINCT order_code, vendor_code, order_date FROM order_facts WHERE vendor_code IS NOT NULL) f JOIN timed t USING (order_code)
), totals AS (
    SELECT vendor_code, count(*) AS orders, count(*) FILTER (late) AS late, max(order_date) AS last_date FROM o GROUP BY 1
), splits AS (
    SELECT t.vendor_code, d.order_date AS split, count(*) AS n, count(*) FILTER (o.late) AS l,
           abs(count(*) FILTER (o.late) * t.orders - count(*) * t.late) AS gap
    FROM totals t JOIN (SELECT DISTINCT vendor_code, order_date FROM o) d ON d.vendor_code = t.vendor_code AND d.order_date < t.last_date
    JOIN o ON o.vendor_code = t.vendor_code AND o.order_date <= d.order_date
    GROUP BY t.vendor_code, d.order_date, t.orders, t.late
), best AS (
    SELECT * FROM splits QUALIFY row_number() OVER (PARTITION BY vendor_code ORDER BY gap DESC, split) = 1
), scored AS (
    SELECT t.*, b.split, b.n, b.l, CASE WHEN t.late BETWEEN 1 AND t.orders - 1
        THEN b.gap / t.orders::DOUBLE / sqrt(t.late * (1 - t.late / t.orders::DOUBLE)) END AS strength
    FROM totals t LEFT JOIN best b USING (vendor_code)
)
SELECT vendor_code, orders, late / orders::DOUBLE AS late_rate, strength,
       CASE WHEN strength > 1.358 THEN (SELECT min(order_date) FROM o WHERE o.vendor_code = s.vendor_code AND o.order_date > s.split) END AS shift_date,
       CASE WHEN strength > 1.358 THEN l / n::DOUBLE END AS rate_before,
       CASE WHEN strength > 1.358 THEN (late - l) / (orders - n)::DOUBLE END AS rate_after
FROM scored s
