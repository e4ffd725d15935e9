-- Share of contacted orders with two or more customer contacts within 24 hours of the first,
-- per market and ISO week (UTC) of the first contact.
WITH c AS (
    SELECT DISTINCT global_entity_id, order_id AS order_code, contact_id, creation_timestamp
    FROM contacts
    WHERE lower(trim(stakeholder)) = 'customer' AND order_id IS NOT NULL
), f AS (
    SELECT global_entity_id, order_code, min(creation_timestamp) AS first_at FROM c GROUP BY 1, 2
), p AS (
    SELECT f.global_entity_id, f.order_code, f.first_at, COUNT(DISTINCT c.contact_id) AS n
    FROM f JOIN c ON f.global_entity_id = c.global_entity_id AND f.order_code = c.order_code
    WHERE c.creation_timestamp <= f.first_at + INTERVAL 24 HOUR
    GROUP BY 1, 2, 3
)
SELECT global_entity_id,
       CAST(date_trunc('week', CAST(timezone('UTC', first_at) AS DATE)) AS DATE) AS week_start,
       COUNT(*) AS contacted_orders,
       COUNT(*) FILTER (WHERE n >= 2) AS repeat_orders,
       (COUNT(*) FILTER (WHERE n >= 2))::DOUBLE / COUNT(*) AS repeat_rate
FROM p
GROUP BY 1, 2
