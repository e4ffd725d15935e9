-- Both payment classes of every home order code.
WITH f AS (SELECT DISTINCT order_code, payment_type_title FROM order_facts),
     p AS (SELECT code, payment_type.code_type AS code_type FROM platform_orders WHERE global_entity_id = 'HOME_BD')
SELECT order_code,
       CASE WHEN payment_type_title IN ('Online Payment', 'Mobile Wallet', 'Gateway Standalone', 'Gateway Online') THEN 'OP'
            WHEN payment_type_title = 'Cash On Delivery' THEN 'COD' END AS by_title,
       CASE WHEN code_type IN ('COD', 'invoice') THEN 'COD' ELSE 'OP' END AS by_code
FROM f LEFT JOIN p ON f.order_code = p.code
