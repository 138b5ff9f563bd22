WITH parties AS (
    SELECT message_id, sender AS alias FROM messages
    UNION SELECT message_id, recipient FROM messages
)
SELECT alias, message_id, chat_id,
    row_number() OVER (PARTITION BY chat_id, alias ORDER BY ts NULLS FIRST, message_id) AS position,
    ts, sender, recipient, content.text AS text, coalesce(len(interactions.likes), 0) AS like_count
FROM messages JOIN parties USING (message_id)
WHERE chat_id IS NOT NULL AND visibility = 'privado' AND alias IS NOT NULL
