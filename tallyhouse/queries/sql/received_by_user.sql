SELECT message_id, recipient,
    row_number() OVER (PARTITION BY recipient ORDER BY ts DESC NULLS LAST, message_id) AS position,
    chat_id, ts, sender, content.text AS text
FROM messages WHERE recipient IS NOT NULL
