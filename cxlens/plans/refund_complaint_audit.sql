-- Refund money per booked reason, by whether a customer complaint on the order backs the reason.
WITH c AS (
    SELECT DISTINCT global_entity_id AS m, order_id AS o, lower(trim(contact_reason_l3)) AS reason
    FROM contacts WHERE stakeholder = 'Customer' AND order_id IS NOT NULL
), r AS (
    SELECT e.global_entity_id, e.order_code, CAST(date_trunc('month', e.created_date) AS DATE) AS month_start,
           lower(trim(b.refund_reason)) AS refund_reason, e.refund_value_local
    FROM refund_events e LEFT JOIN refund_reasons b USING (event_id)
    WHERE e.event_type = 'refund' AND e.refund_value_local > 0
)
SELECT global_entity_id, month_start, refund_reason,
       CASE WHEN EXISTS (SELECT 1 FROM c WHERE m = global_entity_id AND o = order_code AND reason = refund_reason) THEN 'same reason'
            WHEN EXISTS (SELECT 1 FROM c WHERE m = global_entity_id AND o = order_code) THEN 'other reason'
            ELSE 'no complaint' END AS backing,
       count(*) AS refunds, CAST(sum(CAST(refund_value_local AS DECIMAL(38, 9))) AS DOUBLE) AS refund_value
FROM r GROUP BY ALL
