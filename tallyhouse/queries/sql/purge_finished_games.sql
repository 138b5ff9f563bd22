WITH finished AS (
    SELECT game_id, CASE WHEN game_id IN (SELECT game_id FROM trades) THEN 'TRADES'
        WHEN game_id IN (SELECT game_id FROM ({{building_lines}})) THEN 'BUILDING_LINES'
        END AS blocked_by
    FROM games JOIN rounds USING (game_id)
    QUALIFY round_no = max(round_no) OVER (PARTITION BY game_id) AND ended_at IS NOT NULL
),
lost_stock AS (
    FROM stock SEMI JOIN countries USING (game_id, country_id)
    UNION FROM stock SEMI JOIN game_resources USING (game_id, resource_no)
),
lost(game_id, part, amount) AS (
    SELECT game_id, 'country', 1 FROM countries
    UNION ALL SELECT game_id, 'member', len(members) FROM countries
    UNION ALL SELECT game_id, 'achievement', len(achievements) FROM countries
    UNION ALL SELECT game_id, 'resource', 1 FROM game_resources
    UNION ALL SELECT game_id, 'round', 1 FROM rounds
    UNION ALL SELECT game_id, 'stock', 1 FROM lost_stock
    UNION ALL SELECT game_id, 'building', 1 FROM buildings
    JOIN countries USING (game_id, country_id)
    UNION ALL SELECT game_id, 'ledger', 1 FROM (
        FROM ledger SEMI JOIN rounds USING (game_id, round_id)
        UNION FROM ledger SEMI JOIN lost_stock USING (game_id, country_id, resource_no))
)
SELECT f.game_id, blocked_by,
    sum(if(part = 'country', amount, 0))::BIGINT AS country_count,
    sum(if(part = 'member', amount, 0))::BIGINT AS member_count,
    sum(if(part = 'achievement', amount, 0))::BIGINT AS achievement_count,
    sum(if(part = 'resource', amount, 0))::BIGINT AS resource_count,
    sum(if(part = 'round', amount, 0))::BIGINT AS round_count,
    sum(if(part = 'stock', amount, 0))::BIGINT AS stock_count,
    sum(if(part = 'building', amount, 0))::BIGINT AS building_count,
    sum(if(part = 'ledger', amount, 0))::BIGINT AS ledger_count
FROM finished f LEFT JOIN lost ON lost.game_id = if(blocked_by IS NULL, f.game_id, NULL)
GROUP BY ALL
