-- Phones of customers behind logistics cancellations since 2023-12-26 with reachability contacts.
SELECT DISTINCT strftime(o.order_date, '%V') AS week, o.order_code, o.customer_code, c.contact_id,
       p.mobile_country_code, p.mobile_number
FROM order_facts o
JOIN contacts c ON c.order_id = o.order_code
JOIN customer_profiles p ON p.code = o.customer_code AND p.global_entity_id = 'HOME_BD'
WHERE o.order_date >= DATE '2023-12-26' AND o.is_gross_order AND o.status_name = '631 - Logistics Cancellation'
  AND c.global_entity_id = 'HOME_BD' AND c.created_date >= DATE '2023-12-26'
  AND c.contact_reason_l3 IN ('Unable to contact', 'Address change', 'Wrong address/pinpoint')
