-- Home-market orders with a basket edit on or after 2023-09-01 (UTC date), latest edit and count.
SELECT global_entity_id, id AS order_id,
       max(u.created_at_utc) AS last_update_at, count(*) AS updates
FROM (SELECT global_entity_id, id, unnest(basket_updates) AS u FROM platform_orders
      WHERE global_entity_id = 'HOME_BD')
WHERE CAST(timezone('UTC', u.created_at_utc) AS DATE) >= DATE '2023-09-01'
GROUP BY global_entity_id, id
