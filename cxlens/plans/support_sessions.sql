-- A customer's contacts in sessions without a pause of more than 24 hours.
WITH c AS (
    SELECT DISTINCT global_entity_id, stakeholder_id, contact_id, order_id, contact_reason_l3, creation_timestamp AS seen
    FROM contacts WHERE stakeholder = 'Customer' AND stakeholder_id IS NOT NULL
), marked AS (
    SELECT *, coalesce(seen - lag(seen) OVER w > INTERVAL 24 HOUR, true)::INT AS opens
    FROM c WINDOW w AS (PARTITION BY global_entity_id, stakeholder_id ORDER BY seen, contact_id)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY global_entity_id, stakeholder_id ORDER BY seen, contact_id) AS session FROM marked
)
SELECT global_entity_id, stakeholder_id AS customer_code, min(seen) AS session_start, max(seen) AS session_end, count(*) AS contacts,
       count(DISTINCT order_id) AS orders, first(contact_reason_l3 ORDER BY seen, contact_id) AS first_reason
FROM numbered GROUP BY global_entity_id, stakeholder_id, session
