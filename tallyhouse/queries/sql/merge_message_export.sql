WITH {{exported_documents}}
SELECT message_id,
    if(message_id IN (SELECT message_id FROM messages), 'replaced', 'inserted') AS outcome,
    chat_id, ts, sender, status, text, like_count, report_count
FROM exported_messages
QUALIFY line_id = max(line_id) OVER (PARTITION BY message_id)
UNION ALL
SELECT message_id, 'kept', chat_id, ts, sender, status, content.text,
    coalesce(len(interactions.likes), 0), coalesce(len(interactions.reports), 0)
FROM messages ANTI JOIN exported_messages USING (message_id)
