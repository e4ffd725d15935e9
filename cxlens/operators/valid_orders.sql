-- Distinct valid home-market orders.
SELECT DISTINCT order_code, order_date, customer_code, status_code, decline_reason_title
FROM order_facts
WHERE status_code IN (621, 612, 68)
   OR contains(decline_reason_title, 'Customer never received the order')
