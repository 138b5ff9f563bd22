WITH {{exported_documents}}
SELECT message_id, line_id, count(*) OVER (PARTITION BY message_id) AS deliveries,
    chat_id, ts, sender, status, like_count, report_count
FROM exported_messages
QUALIFY line_id = max(line_id) OVER (PARTITION BY message_id)
