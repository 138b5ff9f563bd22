WITH eliminated AS (
    SELECT game_id, country_id, CASE
        WHEN len(members) > 0 THEN 'MEMBERS'
        WHEN EXISTS (FROM trades t WHERE t.game_id = c.game_id
            AND c.country_id IN (origin_id, destination_id, carrier_id)) THEN 'TRADES'
        WHEN EXISTS (FROM ({{building_lines}}) b
            WHERE b.game_id = c.game_id AND b.country_id = c.country_id) THEN 'BUILDING_LINES'
        END AS blocked_by
    FROM countries c WHERE status = 'ELIMINADO'
),
lost(game_id, country_id, part, amount) AS (
    SELECT game_id, country_id, 'achievement', len(achievements) FROM countries
    UNION ALL SELECT game_id, country_id, 'building', 1 FROM buildings
    UNION ALL SELECT game_id, country_id, 'stock', 1 FROM stock
    UNION ALL SELECT game_id, country_id, 'ledger', 1
        FROM ledger JOIN stock USING (game_id, country_id, resource_no)
)
SELECT e.game_id, e.country_id, blocked_by,
    sum(if(part = 'achievement', amount, 0))::BIGINT AS achievement_count,
    sum(if(part = 'building', amount, 0))::BIGINT AS building_count,
    sum(if(part = 'stock', amount, 0))::BIGINT AS stock_count,
    sum(if(part = 'ledger', amount, 0))::BIGINT AS ledger_count
FROM eliminated e
LEFT JOIN lost ON lost.game_id = if(blocked_by IS NULL, e.game_id, NULL)
    AND lost.country_id = e.country_id
GROUP BY ALL
