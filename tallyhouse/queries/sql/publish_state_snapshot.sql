WITH published(table_name, game_id, qty) AS (
    SELECT 'games', game_id, NULL::DECIMAL(28, 2) FROM games
    UNION ALL SELECT 'countries', game_id, NULL FROM countries
    UNION ALL SELECT 'members', game_id, NULL FROM countries, unnest(members)
    UNION ALL SELECT 'achievements', game_id, NULL FROM countries, unnest(achievements)
    UNION ALL SELECT 'game_resources', game_id, NULL FROM game_resources
    UNION ALL SELECT 'stock', game_id, qty FROM stock
    UNION ALL SELECT 'rounds', game_id, NULL FROM rounds
    UNION ALL SELECT 'ledger', game_id, produced - consumed FROM ledger
    UNION ALL SELECT 'buildings', game_id, NULL FROM buildings
    UNION ALL SELECT list_name, game_id, amount FROM ({{building_lines}})
    UNION ALL SELECT 'trades', game_id, NULL FROM trades
    UNION ALL SELECT 'legs', game_id, qty FROM ({{trade_legs}})
)
SELECT table_name, game_id, count(*) AS row_count, sum(qty)::DECIMAL(28, 2) AS total_qty
FROM published GROUP BY ALL
