-- Home-market orders with a customer contact or a self-service session since 2023-09-01.
SELECT global_entity_id, order_id AS order_code
FROM contacts
WHERE global_entity_id = 'HOME_BD' AND created_date >= DATE '2023-09-01'
  AND contains(lower(stakeholder), 'customer')
UNION
SELECT global_entity_id, code
FROM platform_orders
WHERE global_entity_id = 'HOME_BD'
  AND len(list_filter(helpcenter_events, lambda e: e.created_date >= DATE '2023-09-01')) > 0
