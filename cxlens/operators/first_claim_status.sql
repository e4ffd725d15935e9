-- Status of each order's earliest home-market claim since 2023-09-15.
SELECT order_id, exploit_status, created_date AS first_claim_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_date, claim_id) AS rn
  FROM claim_intents
  WHERE global_entity_id = 'HOME_BD' AND created_date >= DATE '2023-09-15'
)
WHERE rn = 1
