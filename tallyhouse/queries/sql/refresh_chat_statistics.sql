SELECT * EXCLUDE (stats),
    total_messages IS DISTINCT FROM stats.messages
    OR public_messages IS DISTINCT FROM stats.public_messages
    OR private_messages IS DISTINCT FROM stats.private_messages
    OR likes IS DISTINCT FROM stats.likes OR reports IS DISTINCT FROM stats.reports
    OR last_message_at IS DISTINCT FROM stats.last_message_at AS was_stale
FROM (
    SELECT game_id AS chat_id, chat.stats AS stats, count(message_id) AS total_messages,
        count(*) FILTER (visibility = 'publico') AS public_messages,
        count(*) FILTER (visibility = 'privado') AS private_messages,
        coalesce(sum(len(interactions.likes)), 0)::BIGINT AS likes,
        coalesce(sum(len(interactions.reports)), 0)::BIGINT AS reports, max(ts) AS last_message_at
    FROM games LEFT JOIN messages ON chat_id = game_id WHERE chat IS NOT NULL GROUP BY ALL)
