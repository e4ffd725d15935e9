-- Profiles grouped by shared phone key (country code and number digits) within each entity.
-- Every profile has one phone key, so the groups are the sets of profiles sharing a key.
WITH p AS (
  SELECT DISTINCT global_entity_id, code,
         mobile_country_code || regexp_replace(mobile_number, '[^0-9]', '', 'g') AS k
  FROM customer_profiles
), g AS (
  SELECT global_entity_id, code,
         CASE WHEN k IS NULL THEN code ELSE min(code) OVER (PARTITION BY global_entity_id, k) END AS group_id
  FROM p
)
SELECT global_entity_id, code AS customer_code, group_id,
       count(*) OVER (PARTITION BY global_entity_id, group_id) AS group_size
FROM g
