-- Customer contacts since 2023-12-16 by vertical, reason and delivery-to-contact bucket.
WITH j AS (
  SELECT c.vertical, c.contact_reason_l3,
         date_sub('second', timezone('UTC', c.creation_timestamp), o.order_delivered_at_local) AS s
  FROM order_facts o
  JOIN contacts c ON o.order_code = c.order_id
  WHERE c.global_entity_id = 'HOME_BD' AND c.created_date >= DATE '2023-12-16' AND c.stakeholder = 'Customer'
)
SELECT vertical, contact_reason_l3,
       CASE WHEN s <= 299 THEN '< 5 mins' WHEN s <= 600 THEN '5min-10min' WHEN s <= 1800 THEN '10min-30min'
            WHEN s <= 3600 THEN '30min-60min' WHEN s <= 10800 THEN '1hr - 3hr' WHEN s <= 21600 THEN '3hr - 6hr'
            WHEN s <= 43200 THEN '6hr - 12hr' WHEN s <= 86400 THEN '12hr - 24hr' ELSE '> 24hr' END AS time_frame,
       count(*) AS count
FROM j GROUP BY ALL
