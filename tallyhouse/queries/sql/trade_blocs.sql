WITH RECURSIVE links AS ({{trade_links}}),
reach AS (
    SELECT game_id, country_id, country_id AS start FROM countries
    UNION
    SELECT game_id, partner_id, start FROM reach JOIN links USING (game_id, country_id)
)
SELECT game_id, country_id, min(start) AS bloc_id, count(*) AS bloc_size FROM reach GROUP BY ALL
