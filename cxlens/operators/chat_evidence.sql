-- Home-market chats since 2024-03-01: transcript, links in the subject, attachment messages.
WITH c AS (
  SELECT chat_id, contact_reason_l3, content, order_id,
         list_filter(list_transform(message_history, lambda m: m.content), lambda x: x IS NOT NULL) AS msgs
  FROM chats
  WHERE global_entity_id = 'HOME_BD' AND created_date >= DATE '2024-03-01'
)
SELECT chat_id AS id, contact_reason_l3 AS ccr3, content AS chat_subject, order_id AS order_code,
       CASE WHEN len(msgs) > 0 THEN array_to_string(msgs, ' ') END AS chat,
       regexp_extract_all(content, 'https?://\S+') AS picture_link_subject,
       CASE WHEN len(list_filter(msgs, lambda m: contains(m, 'files.example.test'))) > 0
            THEN array_to_string(list_filter(msgs, lambda m: contains(m, 'files.example.test')), ' , ') END
         AS picture_link_content
FROM c
