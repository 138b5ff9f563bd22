WITH owned AS (
    SELECT DISTINCT unnest(members).alias AS alias, game_id, country_id, len(achievements) AS medals
    FROM countries
),
listed AS (SELECT DISTINCT unnest(chat.participants).alias AS alias, game_id FROM games),
known AS (SELECT alias FROM owned UNION SELECT alias FROM listed UNION SELECT sender FROM messages)
SELECT alias,
    (SELECT count(DISTINCT game_id) FROM owned o WHERE o.alias = k.alias) AS game_count,
    (SELECT coalesce(sum(medals), 0)::BIGINT FROM owned o WHERE o.alias = k.alias) AS medals,
    (SELECT count(DISTINCT trade_id) FROM owned o JOIN trades USING (game_id)
        WHERE o.alias = k.alias AND country_id IN (origin_id, destination_id)) AS trade_count,
    (SELECT coalesce(sum(debt), 0)::BIGINT FROM owned o JOIN ledger USING (game_id, country_id)
        WHERE o.alias = k.alias) AS debt_total,
    (SELECT count(*) FROM listed l WHERE l.alias = k.alias) AS chat_count,
    count(message_id) AS messages_sent,
    coalesce(sum(len(interactions.likes)), 0)::BIGINT AS likes_received,
    coalesce(sum(len(interactions.reports)), 0)::BIGINT AS reports_received,
    max(ts) AS last_message_at
FROM known k LEFT JOIN messages ON sender = alias WHERE alias IS NOT NULL GROUP BY alias
