-- Very late retail orders with a customer contact, vertical group, reason and first claim status.
WITH legs AS (
  SELECT created_date, platform_order_code AS order_id, vendor.vertical_type AS v,
         timings.promised_delivery_time AS p, unnest(deliveries) AS d
  FROM logistics_orders
  WHERE entity.id = 'HOME_BD' AND created_date >= DATE '2023-09-15'
    AND vendor.vertical_type IN ('darkstores', 'butchery', 'fruits_and_vegetables', 'supermarket', 'fishery',
        'snacks_and_sweets', 'beauty', 'stationery_and_books', 'bakery', 'flowers_and_plants',
        'health_and_wellness', 'pets', 'mother_and_baby', 'mini_market', 'home_and_gifts',
        'courier_business', 'convenience', 'electronics')
), late AS (
  SELECT created_date, order_id, v FROM legs
  WHERE d.timings.actual_delivery_time / 60.0::DOUBLE - p / 60.0::DOUBLE > 40
), fc AS (
  SELECT order_id, exploit_status FROM (
    SELECT order_id, exploit_status, row_number() OVER (PARTITION BY order_id ORDER BY created_date, claim_id) AS rn
    FROM claim_intents WHERE global_entity_id = 'HOME_BD' AND created_date >= DATE '2023-09-15')
  WHERE rn = 1
)
SELECT DISTINCT late.created_date, late.order_id,
       CASE WHEN v = 'darkstores' THEN 'dmart' WHEN v IN ('butchery', 'fruits_and_vegetables', 'supermarket',
            'fishery', 'snacks_and_sweets', 'beauty', 'stationery_and_books', 'bakery', 'flowers_and_plants',
            'health_and_wellness', 'pets', 'mother_and_baby', 'mini_market', 'home_and_gifts',
            'courier_business', 'convenience', 'electronics') THEN 'shops' ELSE v END AS vertical,
       c.contact_reason_l3, fc.exploit_status
FROM late
JOIN contacts c ON c.order_id = late.order_id AND c.global_entity_id = 'HOME_BD'
     AND c.created_date >= DATE '2023-09-15' AND c.stakeholder = 'Customer'
LEFT JOIN fc ON fc.order_id = late.order_id
