-- Every contact with its order; without one, the customer's last order before the contact.
WITH c AS (
    SELECT DISTINCT contact_id, global_entity_id, creation_timestamp, order_id, stakeholder_id FROM contacts
), earlier AS (
    SELECT c.contact_id, o.code, o.ordered_at_utc,
           row_number() OVER (PARTITION BY c.contact_id ORDER BY o.ordered_at_utc DESC, o.id DESC) AS nth
    FROM c
    JOIN customer_profiles p ON p.global_entity_id = c.global_entity_id AND p.code = c.stakeholder_id
    JOIN platform_orders o ON o.global_entity_id = p.global_entity_id AND o.customer_uuid = p.uuid
    WHERE c.order_id IS NULL AND o.ordered_at_utc <= c.creation_timestamp AT TIME ZONE 'UTC'
)
SELECT c.contact_id, c.global_entity_id, c.creation_timestamp, coalesce(c.order_id, e.code) AS order_code,
       CASE WHEN c.order_id IS NOT NULL THEN 'given' WHEN e.contact_id IS NOT NULL THEN 'last order' ELSE 'none' END AS source,
       date_diff('microsecond', e.ordered_at_utc, c.creation_timestamp AT TIME ZONE 'UTC') / 3600000000.0::DOUBLE AS hours_since_order
FROM c LEFT JOIN earlier e ON e.contact_id = c.contact_id AND e.nth = 1
