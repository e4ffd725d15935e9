-- Home-market survey responses of Nov-Dec 2023 beside every claim on the same order.
SELECT s.ticket_id, s.response_date_local, s.ccr3, s.csat_score, c.exploit_status
FROM csat_responses s JOIN claim_intents c ON s.pd_order_code = c.order_id
WHERE s.global_entity_id = 'HOME_BD' AND s.response_date_local BETWEEN DATE '2023-11-01' AND DATE '2023-12-31'
