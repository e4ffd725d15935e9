-- Customer contacts within a day of an order that came more than 40 minutes late.
WITH o AS (
    SELECT DISTINCT entity.id AS m, platform_order_code AS code, created_at,
           timings.actual_delivery_time - timings.promised_delivery_time AS late
    FROM logistics_orders
), c AS (
    SELECT DISTINCT ON (contact_id) * FROM contacts WHERE stakeholder = 'Customer'
)
SELECT m AS global_entity_id, code AS order_code, created_at AS order_created_at, late AS seconds_late,
       contact_id, creation_timestamp AS contacted_at, contact_reason_l3
FROM o JOIN c ON global_entity_id = m AND order_id = code
WHERE late > 2400 AND creation_timestamp BETWEEN created_at AND created_at + INTERVAL 24 HOURS
