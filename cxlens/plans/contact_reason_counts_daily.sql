-- Daily contacts per market, normalised stakeholder and reason.
SELECT global_entity_id, created_date, lower(trim(stakeholder)) AS stakeholder, contact_reason_l3,
       count(DISTINCT contact_id) AS contacts, count(*) AS rows
FROM contacts GROUP BY ALL
