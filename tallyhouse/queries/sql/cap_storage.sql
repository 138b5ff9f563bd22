WITH RECURSIVE moves AS (
    SELECT entry_id, game_id, country_id, resource_no, produced - consumed AS movement,
        row_number() OVER (PARTITION BY game_id, country_id, resource_no ORDER BY entry_id) AS n
    FROM ledger WHERE produced != consumed AND entry_kind IS DISTINCT FROM 'audit'
),
walk AS (
    SELECT game_id, country_id, resource_no, cap, 0::BIGINT AS n, qty AS balance, qty AS uncapped
    FROM ({{capped_stock}})
    UNION ALL
    SELECT game_id, country_id, resource_no, cap, moves.n,
        least(balance + movement, cap), balance + movement
    FROM walk JOIN moves USING (game_id, country_id, resource_no) WHERE moves.n = walk.n + 1
)
SELECT entry_id, game_id, country_id, resource_no, movement, balance, uncapped - balance AS clipped
FROM moves JOIN walk USING (game_id, country_id, resource_no, n)
