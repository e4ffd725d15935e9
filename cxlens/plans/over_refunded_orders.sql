-- Home-market orders whose refunds and compensations exceed the order's value.
WITH paid AS (
    SELECT order_code, count(*) FILTER (refund_value_local > 0 OR comp_value_local > 0) AS events,
           sum(CAST(refund_value_local AS DECIMAL(38, 9)) + CAST(comp_value_local AS DECIMAL(38, 9))) AS paid_back
    FROM refund_events WHERE global_entity_id = 'HOME_BD' GROUP BY 1
), o AS (
    SELECT order_code, customer_code, gmv_gross_local AS order_value,
           row_number() OVER (PARTITION BY order_code ORDER BY gmv_gross_local DESC, customer_code DESC NULLS LAST) AS k
    FROM order_facts WHERE gmv_gross_local IS NOT NULL
), e AS (
    SELECT order_code, customer_code, events, CAST(paid_back AS DOUBLE) AS paid_back, order_value,
           CAST(round(paid_back - CAST(order_value AS DECIMAL(38, 9)), 2) AS DOUBLE) AS excess
    FROM paid JOIN o USING (order_code) WHERE k = 1
)
SELECT * FROM e WHERE excess > 0
