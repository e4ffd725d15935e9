-- Customer contact rate per market, ISO week of the local order date and vertical group.
WITH contacted AS (
    SELECT global_entity_id, order_id AS order_code, COUNT(DISTINCT contact_id) AS contacts
    FROM contacts
    WHERE lower(trim(stakeholder)) = 'customer' AND order_id IS NOT NULL
    GROUP BY 1, 2
), orders AS (
    SELECT global_entity_id, code AS order_code,
           CAST(date_trunc('week', ordered_at_date_local) AS DATE) AS week_start,
           CASE WHEN business_type_apac IN ('kitchens', 'concepts') THEN 'restaurants'
                ELSE business_type_apac END AS vertical_group
    FROM platform_orders
    WHERE is_valid_order
)
SELECT o.global_entity_id, o.week_start, o.vertical_group,
       COUNT(*) AS valid_orders,
       COUNT(c.contacts) AS contacted_orders,
       COALESCE(SUM(c.contacts), 0) AS contacts,
       COUNT(c.contacts)::DOUBLE / COUNT(*) AS contact_rate,
       COALESCE(SUM(c.contacts), 0)::DOUBLE / COUNT(*) AS contacts_per_order
FROM orders o
LEFT JOIN contacted c ON o.global_entity_id = c.global_entity_id AND o.order_code = c.order_code
GROUP BY 1, 2, 3
