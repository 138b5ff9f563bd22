SELECT message_id, chat_id,
    row_number() OVER (PARTITION BY chat_id ORDER BY ts NULLS FIRST, message_id) AS position,
    ts, sender, content.text AS text,
    coalesce(len(interactions.likes), 0) AS like_count,
    coalesce(len(interactions.reports), 0) AS report_count
FROM messages WHERE chat_id IS NOT NULL AND visibility = 'publico'
