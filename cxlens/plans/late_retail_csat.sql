-- Survey scores of retail orders more than 40 minutes late with a customer contact, since 2023-09-15.
WITH legs AS (
  SELECT created_date, platform_order_code AS order_id, timings.promised_delivery_time AS p,
         unnest(deliveries) AS d
  FROM logistics_orders
  WHERE entity.id = 'HOME_BD' AND created_date >= DATE '2023-09-15'
    AND vendor.vertical_type IN ('darkstores', 'butchery', 'fruits_and_vegetables', 'supermarket', 'fishery',
        'snacks_and_sweets', 'beauty', 'stationery_and_books', 'bakery', 'flowers_and_plants',
        'health_and_wellness', 'pets', 'mother_and_baby', 'mini_market', 'home_and_gifts',
        'courier_business', 'convenience', 'electronics')
), late AS (
  SELECT created_date, order_id FROM legs
  WHERE d.timings.actual_delivery_time / 60.0::DOUBLE - p / 60.0::DOUBLE > 40
)
SELECT DISTINCT late.created_date, late.order_id, s.csat_score
FROM late
LEFT JOIN csat_responses s ON s.pd_order_code = late.order_id AND s.global_entity_id = 'HOME_BD'
     AND s.created_date_local >= DATE '2023-09-15'
WHERE late.order_id IN (SELECT order_id FROM contacts WHERE global_entity_id = 'HOME_BD'
                        AND created_date >= DATE '2023-09-15' AND stakeholder = 'Customer')
