SELECT chat_id, sender AS alias, message_count AS messages_sent
FROM ({{messages_per_sender}})
QUALIFY row_number() OVER (PARTITION BY chat_id ORDER BY message_count DESC, sender NULLS LAST) = 1
