-- Post-delivery claims of reviewed customers, and how often the red filter hits genuine ones.
WITH p AS (
    SELECT global_entity_id, code, bool_or(is_genuine) AS is_genuine
    FROM customer_profiles WHERE is_labelled AND is_genuine IS NOT NULL GROUP BY 1, 2
), c AS (
    SELECT c.global_entity_id, CAST(date_trunc('week', created_date_localtime) AS DATE) AS week_start, p.is_genuine,
           coalesce(len(list_filter(flatten(list_transform(claim_attempts, lambda a: a.filter_results)),
                                    lambda f: f.filter_result = 'true' AND f.filter_color = 'red')) > 0, false) AS is_flagged
    FROM claim_intents c JOIN p ON p.global_entity_id = c.global_entity_id AND p.code = c.customer_id
    WHERE contact_reason_l1 = 'Post-Delivery'
), n AS (
    SELECT global_entity_id, week_start, count(*) AS claims, count(*) FILTER (is_flagged) AS flagged,
           count(*) FILTER (is_genuine) AS genuine, count(*) FILTER (is_flagged AND is_genuine) AS false_positives
    FROM c GROUP BY 1, 2
)
SELECT *, false_positives / nullif(genuine, 0)::DOUBLE AS false_positive_rate,
       false_positives / nullif(flagged, 0)::DOUBLE AS false_alarm_share
FROM n
