SELECT p.message_id AS proposal_id, r.message_id AS reply_id, p.chat_id,
    p.ts AS proposed_at, r.ts AS replied_at
FROM messages p
JOIN messages r ON r.chat_id = p.chat_id AND r.sender = p.recipient AND r.recipient = p.sender
WHERE p.visibility = 'privado' AND r.visibility = 'privado'
    AND p.content.kind = 'propuesta_comercio'
    AND r.ts > p.ts AND r.ts <= p.ts + INTERVAL 60 MINUTE
