SELECT message_id, sender,
    row_number() OVER (PARTITION BY sender ORDER BY ts DESC NULLS LAST, message_id) AS position,
    chat_id, ts, visibility, recipient, content.text AS text
FROM messages WHERE sender IS NOT NULL
