-- Order-level delivery-quality fact table since 2023-09-01 (the month start six months before
-- 2024-03-15) for HOME_BD and SISTER_BD: one row per primary leg, one for an order without one.
WITH lo AS (
    SELECT entity.id AS global_entity_id, platform_order_code AS order_code, zone_id AS lg_zone_id,
           country_code, timezone, created_at, is_preorder, timings,
           list_filter(deliveries, lambda d: coalesce(d.is_primary, false)) AS prim
    FROM logistics_orders
    WHERE entity.id IN ('HOME_BD', 'SISTER_BD') AND created_date >= DATE '2023-09-01'
), legs0 AS (
    SELECT global_entity_id, order_code, lg_zone_id, country_code, timezone, created_at, is_preorder,
           timings, unnest(prim) AS leg
    FROM lo WHERE len(prim) > 0
    UNION ALL
    SELECT global_entity_id, order_code, lg_zone_id, country_code, timezone, created_at, is_preorder,
           timings, NULL AS leg
    FROM lo WHERE prim IS NULL OR len(prim) = 0
), legs AS (
    SELECT *, sum(leg.stacked_deliveries) OVER (PARTITION BY global_entity_id, order_code) AS stacked
    FROM legs0
), countries AS (
    SELECT global_entity_id, name AS country FROM markets WHERE management_entity = 'Asia Pacific Group'
), thr AS (
    SELECT country_code, max(distance_threshold_km) AS km FROM markets GROUP BY country_code
), firsts AS (
    SELECT DISTINCT uuid AS cu, first_order_all_at_utc AS ft
    FROM customer_profiles WHERE uuid IS NOT NULL AND first_order_all_at_utc IS NOT NULL
), orders AS (
    SELECT p.global_entity_id, p.code AS order_code, p.uuid, p.payment_type.code_type AS code_type,
           p.is_gross_order, p.is_valid_order, p.is_failed_order, p.is_subscriber_order,
           p.is_subscription_benefit_order, p.is_corporate_order, p.business_type_apac,
           coalesce(p.global_entity_id = 'HOME_BD'
                    AND len(list_filter(p.basket_updates,
                            lambda u: CAST(timezone('UTC', u.created_at_utc) AS DATE) >= DATE '2023-09-01')) > 0,
                    false) AS is_basket_updated_order,
           f.cu IS NOT NULL AS is_new_customers
    FROM platform_orders p
    LEFT JOIN firsts f ON p.customer_uuid = f.cu AND p.ordered_at_utc = f.ft
    WHERE p.global_entity_id IN ('HOME_BD', 'SISTER_BD') AND p.is_gross_order AND p.is_own_delivery
      AND p.created_date_utc >= DATE '2023-09-01'
), touched AS (
    SELECT global_entity_id, order_id AS order_code
    FROM contacts
    WHERE global_entity_id = 'HOME_BD' AND created_date >= DATE '2023-09-01'
      AND contains(lower(stakeholder), 'customer')
    UNION
    SELECT global_entity_id, code
    FROM platform_orders
    WHERE global_entity_id = 'HOME_BD'
      AND len(list_filter(helpcenter_events, lambda e: e.created_date >= DATE '2023-09-01')) > 0
), j AS (
    SELECT l.*, c.country, thr.km, o.uuid, o.code_type, o.is_gross_order, o.is_valid_order,
           o.is_failed_order, o.is_subscriber_order, o.is_subscription_benefit_order,
           o.is_corporate_order, o.business_type_apac, o.is_basket_updated_order, o.is_new_customers,
           t.order_code IS NOT NULL AS touched,
           (l.timings.actual_delivery_time - l.timings.promised_delivery_time) / 60.0 AS delta,
           l.leg.delivery_distance AS dist
    FROM legs l
    JOIN countries c ON l.global_entity_id = c.global_entity_id
    LEFT JOIN thr ON l.country_code = thr.country_code
    JOIN orders o ON l.global_entity_id = o.global_entity_id AND l.order_code = o.order_code
    LEFT JOIN touched t ON l.global_entity_id = t.global_entity_id AND l.order_code = t.order_code
), flagged AS (
    SELECT *,
           delta > 5 OR delta < -15 AS off_time,
           dist <= km * 1000 AND NOT is_preorder AND timings.actual_delivery_time / 60.0 > 40 AS sdd,
           coalesce(timezone(timezone, leg.rider_dropped_off_at), timezone(timezone, created_at)) AS local_at
    FROM j
), scored AS (
    SELECT *, coalesce(is_failed_order OR touched OR is_basket_updated_order OR off_time OR sdd, false)
              AS non_seamless
    FROM flagged
)
SELECT uuid, local_at AS ordered_at_local, CAST(local_at AS DATE) AS ordered_at_date_local,
       global_entity_id, lg_zone_id, country, order_code,
       coalesce(business_type_apac, 'NULL') AS vertical_type,
       CASE WHEN code_type IN ('COD', 'invoice') THEN 'COD' ELSE 'OP' END AS payment_type_code_type,
       CASE WHEN dist > km * 1000 THEN 'Long Distance' ELSE 'Short Distance' END AS delivery_distance,
       coalesce(stacked > 0, false) AS is_stacked_order,
       is_gross_order, is_valid_order, is_subscriber_order, is_subscription_benefit_order,
       is_corporate_order, dist AS delivery_distance_in_meters,
       timings.actual_delivery_time / 60.0 AS dt, timings.promised_delivery_time / 60.0 AS pdt,
       (timings.actual_delivery_time - timings.promised_delivery_time) / 60.0 AS dt_from_pdt,
       is_new_customers,
       NOT non_seamless AS is_seamless_order, non_seamless AS is_non_seamless_order,
       coalesce(is_failed_order, false) AS is_failed_order, touched AS is_ticket_automation_order,
       is_basket_updated_order, coalesce(sdd, false) AS is_sdd_dt_more,
       coalesce(off_time AND NOT is_failed_order, false) AS is_order_not_on_time
FROM scored
