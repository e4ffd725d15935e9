-- Distinct contacts per entity, UTC hour of creation and reason (NULL reason is its own group).
SELECT global_entity_id, date_trunc('hour', creation_timestamp) AS hour_start, contact_reason_l3,
       count(DISTINCT contact_id) AS contacts
FROM contacts
GROUP BY ALL
