-- Mean survey score by claim status for the home market and OTHER_SG, Nov-Dec 2023.
SELECT s.global_entity_id, c.exploit_status, count(*) AS responses, count(s.csat_score) AS scored,
       avg(s.csat_score) AS mean_csat
FROM csat_responses s JOIN claim_intents c ON s.pd_order_code = c.order_id
WHERE s.global_entity_id IN ('HOME_BD', 'OTHER_SG')
  AND s.response_date_local BETWEEN DATE '2023-11-01' AND DATE '2023-12-31'
GROUP BY ALL
