SELECT message_id, chat_id, sender, recipient,
    row_number() OVER (thread ORDER BY ts NULLS FIRST, message_id) AS position,
    count(*) OVER thread AS thread_size, ts, content.text AS text
FROM messages
WHERE visibility = 'privado' AND chat_id IS NOT NULL AND sender IS NOT NULL
    AND recipient IS NOT NULL
WINDOW thread AS (PARTITION BY chat_id, sender, recipient)
