-- Distinct contacts since 2023-09-17 over valid orders, per home-market stakeholder id.
WITH o AS (
  SELECT customer_code, count(DISTINCT order_code) AS orders FROM order_facts
  WHERE order_date >= DATE '2023-09-17' AND customer_code IS NOT NULL
    AND (status_code IN (621, 612, 68) OR contains(decline_reason_title, 'Customer never received the order'))
  GROUP BY customer_code
), i AS (
  SELECT stakeholder_id AS customer_code, count(DISTINCT contact_id) AS incidents FROM contacts
  WHERE global_entity_id = 'HOME_BD' AND created_date >= DATE '2023-09-17' AND stakeholder_id IS NOT NULL
  GROUP BY stakeholder_id
)
SELECT i.customer_code, i.incidents, i.incidents / nullif(o.orders, 0)::DOUBLE AS incident_rate
FROM i LEFT JOIN o USING (customer_code)
