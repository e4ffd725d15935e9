-- Late online-paid orders of 2023-03-23 to 2023-04-21 with a lateness complaint and a refund.
WITH o AS (
  SELECT order_date, order_code, status_name, payment_type_title,
         CASE WHEN business_type_apac IN ('kitchens', 'concepts') THEN 'restaurants' ELSE business_type_apac END
           AS business_type_apac
  FROM order_facts
  WHERE order_date BETWEEN DATE '2023-03-23' AND DATE '2023-04-21' AND is_gross_order AND is_online_payment
    AND NOT is_subscriber_order
), l0 AS (
  SELECT platform_order_code AS order_code, timings.promised_delivery_time AS p,
         unnest(deliveries).timings.actual_delivery_time AS a
  FROM logistics_orders
  WHERE entity.id = 'HOME_BD' AND created_date BETWEEN DATE '2023-03-23' AND DATE '2023-04-21'
), l AS (
  SELECT order_code, a / 60.0::DOUBLE AS dt, p / 60.0::DOUBLE AS pdt, a / 60.0::DOUBLE - p / 60.0::DOUBLE AS delay_in_min
  FROM l0 WHERE a / 60.0::DOUBLE - p / 60.0::DOUBLE >= 20
), c AS (
  SELECT order_id AS order_code, contact_reason_l3 FROM contacts
  WHERE created_date BETWEEN DATE '2023-03-23' AND DATE '2023-04-21' AND stakeholder = 'Customer'
    AND (contact_reason_l3 IN ('Complain about late order', 'Request: order will take longer than expected',
         'Request: order is late, does not want to wait', 'Moderate delay', 'Delayed delivery', 'Severe delay')
         OR contains(lower(contact_reason_l3), 'delay'))
), r AS (
  SELECT order_code, refund_value_local AS refund_amount_local FROM refund_events
  WHERE global_entity_id = 'HOME_BD' AND event_type = 'refund'
    AND created_date BETWEEN DATE '2023-03-23' AND DATE '2023-04-21'
)
SELECT DISTINCT o.order_date, o.order_code, o.status_name, o.payment_type_title, o.business_type_apac,
       l.dt, l.pdt, l.delay_in_min, c.contact_reason_l3, r.refund_amount_local
FROM o JOIN l USING (order_code) JOIN c USING (order_code) JOIN r USING (order_code)
