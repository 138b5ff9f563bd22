SELECT chat_id, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS total_messages,
    count(*) FILTER (visibility = 'publico') AS public_messages,
    count(*) FILTER (visibility = 'privado') AS private_messages,
    coalesce(sum(len(interactions.likes)), 0)::BIGINT AS likes,
    coalesce(sum(len(interactions.reports)), 0)::BIGINT AS reports, max(ts) AS last_message_at
FROM messages WHERE chat_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
