-- Home-market post-delivery claims since 2024-03-08 with a 'true' and 'red' filter result.
SELECT DISTINCT created_date_localtime, order_id, customer_id, exploit_status
FROM claim_intents
WHERE global_entity_id = 'HOME_BD' AND contact_reason_l1 = 'Post-Delivery'
  AND created_date_localtime >= DATE '2024-03-08'
  AND len(list_filter(claim_attempts, lambda a: len(list_filter(a.filter_results,
        lambda f: f.filter_result = 'true' AND f.filter_color = 'red')) > 0)) > 0
