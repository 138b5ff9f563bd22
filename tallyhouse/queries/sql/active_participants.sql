SELECT *, count(*) OVER (PARTITION BY alias) AS active_chats
FROM (
    SELECT p.alias AS alias, game_id AS chat_id, min(p.joined_at) AS joined_at
    FROM games, unnest(chat.participants) AS listed(p)
    WHERE p.active AND p.alias IS NOT NULL GROUP BY ALL)
