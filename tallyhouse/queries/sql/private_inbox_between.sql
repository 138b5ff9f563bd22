SELECT message_id, recipient,
    row_number() OVER (PARTITION BY recipient ORDER BY ts, message_id) AS position,
    chat_id, ts, sender, content.text AS text
FROM messages
WHERE visibility = 'privado' AND recipient IS NOT NULL
    AND ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-06-01 00:00:00+00'
