SELECT chat_id, sender, count(*) AS message_count FROM messages
WHERE chat_id IS NOT NULL GROUP BY ALL
