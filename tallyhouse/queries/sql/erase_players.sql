WITH closed AS (
    SELECT alias FROM (SELECT unnest(chat.participants, recursive := true) FROM games)
    WHERE alias IS NOT NULL GROUP BY alias HAVING count(*) = count(*) FILTER (NOT active)
),
mentions AS (
    SELECT 'games' AS table_name, game_id, unnest(chat.participants).alias AS alias FROM games
    UNION ALL BY NAME
    SELECT 'countries' AS table_name, game_id, country_id, unnest(members).alias AS alias
    FROM countries
    UNION ALL BY NAME
    SELECT 'messages' AS table_name, chat_id AS game_id, message_id, sender,
        unnest(list_concat([sender, recipient, moderation.moderator], interactions.likes,
            [report.reporter FOR report IN interactions.reports])) AS alias
    FROM messages
),
marked AS (
    SELECT *, alias IN (FROM closed) AS is_erased,
        if(sender IN (FROM closed), 'deleted', 'rewritten') AS outcome
    FROM mentions WHERE alias IS NOT NULL
)
SELECT table_name, game_id, country_id, message_id, outcome,
    count(*) FILTER (is_erased) AS erased_count,
    count(*) FILTER (NOT is_erased AND outcome = 'rewritten') AS kept_count
FROM marked GROUP BY ALL HAVING erased_count > 0
