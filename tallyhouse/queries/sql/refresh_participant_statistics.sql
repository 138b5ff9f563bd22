WITH listed AS (
    SELECT DISTINCT game_id, p.alias AS alias FROM games, unnest(chat.participants) AS listed(p)
)
SELECT game_id AS chat_id, alias, count(message_id) AS messages_sent,
    coalesce(sum(len(interactions.reports)), 0)::BIGINT AS reports_received
FROM listed LEFT JOIN messages ON chat_id = game_id AND sender = alias
WHERE alias IS NOT NULL GROUP BY ALL
