-- Initial basket value of home-market platform orders created since 2024-03-08.
SELECT code AS order_code, uuid, initial_gfv_local
FROM platform_orders
WHERE global_entity_id = 'HOME_BD' AND created_date_utc >= DATE '2024-03-08'
  AND initial_gfv_local IS NOT NULL
