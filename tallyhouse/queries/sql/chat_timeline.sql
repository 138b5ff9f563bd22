SELECT message_id, chat_id,
    row_number() OVER (PARTITION BY chat_id ORDER BY ts NULLS FIRST, message_id) AS position,
    ts, visibility, sender, recipient, status, content.kind AS content_kind, content.text AS text
FROM messages WHERE chat_id IS NOT NULL
