-- One row per platform order with lateness, customer contacts, money paid back, survey score and claims.
WITH l AS (
    SELECT entity.id AS m, platform_order_code AS o,
           max((timings.actual_delivery_time - timings.promised_delivery_time) / 60.0::DOUBLE) AS minutes_late
    FROM logistics_orders GROUP BY 1, 2
), c AS (
    SELECT global_entity_id AS m, order_id AS o, count(DISTINCT contact_id) AS n, min(creation_timestamp) AS first_at
    FROM contacts WHERE stakeholder = 'Customer' GROUP BY 1, 2
), r AS (
    SELECT global_entity_id AS m, order_code AS o,
           CAST(sum(CAST(refund_value_local AS DECIMAL(38, 9))) AS DOUBLE) AS refund_value,
           CAST(sum(CAST(comp_value_local AS DECIMAL(38, 9))) AS DOUBLE) AS comp_value
    FROM refund_events GROUP BY 1, 2
), s AS (
    SELECT global_entity_id AS m, pd_order_code AS o, avg(csat_score) AS mean_csat FROM csat_responses GROUP BY 1, 2
), f AS (
    SELECT global_entity_id AS m, order_id AS o, count(*) AS claims FROM claim_intents GROUP BY 1, 2
)
SELECT p.id, p.global_entity_id, p.code AS order_code, p.ordered_at_date_local AS order_date, p.status_name,
       l.minutes_late, coalesce(c.n, 0) AS customer_contacts, c.first_at AS first_contact_at,
       coalesce(r.refund_value, 0) AS refund_value, coalesce(r.comp_value, 0) AS comp_value,
       s.mean_csat, coalesce(f.claims, 0) AS claims
FROM platform_orders p
LEFT JOIN l ON l.m = p.global_entity_id AND l.o = p.code
LEFT JOIN c ON c.m = p.global_entity_id AND c.o = p.code
LEFT JOIN r ON r.m = p.global_entity_id AND r.o = p.code
LEFT JOIN s ON s.m = p.global_entity_id AND s.o = p.code
LEFT JOIN f ON f.m = p.global_entity_id AND f.o = p.code
