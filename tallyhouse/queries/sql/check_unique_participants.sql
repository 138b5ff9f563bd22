SELECT game_id AS chat_id, p.alias AS alias, count(*) AS listings
FROM games, unnest(chat.participants) AS listed(p)
WHERE p.alias IS NOT NULL GROUP BY ALL HAVING count(*) > 1
