-- Dark-store orders since 2024-03-01 with refund total, SKU list and chat evidence.
WITH o AS (
  SELECT DISTINCT order_date, order_code, vendor_code, vendor_name FROM order_facts
  WHERE order_date >= DATE '2024-03-01' AND is_gross_order AND lower(vertical_type) = 'darkstores'
), r AS (
  SELECT order_code,
         CAST(CAST(sum(CAST(refund_value_local + comp_value_local AS DECIMAL(38,9))) AS VARCHAR) AS DOUBLE) AS total_refund_amount
  FROM refund_events GROUP BY order_code
), s AS (
  SELECT order_code, string_agg(sku, ', ' ORDER BY sku) AS sku FROM order_items
  WHERE order_date_local >= DATE '2024-02-24' GROUP BY order_code
), c0 AS (
  SELECT chat_id, contact_reason_l3, content, order_id,
         list_filter(list_transform(message_history, lambda m: m.content), lambda x: x IS NOT NULL) AS msgs
  FROM chats WHERE global_entity_id = 'HOME_BD' AND created_date >= DATE '2024-03-01'
), c AS (
  SELECT order_id, chat_id AS id, content AS chat_subject, contact_reason_l3 AS ccr3,
         regexp_extract_all(content, 'https?://\S+') AS picture_link_subject,
         CASE WHEN len(list_filter(msgs, lambda m: contains(m, 'files.example.test'))) > 0
              THEN array_to_string(list_filter(msgs, lambda m: contains(m, 'files.example.test')), ' , ') END
           AS picture_link_content,
         CASE WHEN len(msgs) > 0 THEN array_to_string(msgs, ' ') END AS chat
  FROM c0
)
SELECT o.order_date, o.order_code, o.vendor_code, o.vendor_name, r.total_refund_amount, s.sku,
       c.id, c.chat_subject, c.ccr3, c.picture_link_subject, c.picture_link_content, c.chat
FROM o LEFT JOIN r USING (order_code) LEFT JOIN s USING (order_code)
     LEFT JOIN c ON c.order_id = o.order_code
